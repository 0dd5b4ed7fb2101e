-- Every loaded sales row, seven delivered columns.
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount FROM shop_transactions
