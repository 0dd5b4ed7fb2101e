-- Every sale with the running total by sale date (NULL last) and sale id; equal keys share a value.
SELECT sale_id, sale_date, total_amount,
       CAST(SUM(total_amount) OVER (ORDER BY sale_date NULLS LAST, sale_id) AS DECIMAL(22,2)) AS cumulative_sales
FROM shop_transactions
ORDER BY sale_date NULLS LAST, sale_id
