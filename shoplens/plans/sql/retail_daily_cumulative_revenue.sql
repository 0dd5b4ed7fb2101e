-- Revenue per sale date with the running total up to and including it (NULL date last).
WITH days AS (
  SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS day_revenue
  FROM shop_transactions GROUP BY sale_date)
SELECT sale_date, day_revenue,
       CAST(SUM(day_revenue) OVER (ORDER BY sale_date NULLS LAST) AS DECIMAL(22,2)) AS cumulative_revenue
FROM days
ORDER BY sale_date NULLS LAST
