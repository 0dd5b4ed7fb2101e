-- Customers whose total is strictly above the mean customer total, compared without division.
WITH current_customer AS (
  SELECT customer_id, customer_name, city, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC,
      customer_name DESC NULLS LAST, city DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM shop_customer_feed) WHERE rn = 1),
totals AS (
  SELECT c.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_spending
  FROM shop_transactions s JOIN current_customer c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name),
stats AS (SELECT SUM(total_spending) AS total_sum, COUNT(total_spending) AS n FROM totals)
SELECT t.customer_id, t.customer_name, t.total_spending
FROM totals t CROSS JOIN stats
WHERE t.total_spending * stats.n > stats.total_sum
ORDER BY total_spending DESC, customer_id
