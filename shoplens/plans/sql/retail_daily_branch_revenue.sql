-- Revenue and row count per branch id and sale date.
SELECT branch_id, sale_date, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS sale_rows
FROM shop_transactions
GROUP BY branch_id, sale_date
