-- Sum of every loaded sale amount.
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM shop_transactions
