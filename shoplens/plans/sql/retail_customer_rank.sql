-- Customers ranked by spend; ties share a rank and leave a gap.
WITH current_customer AS (
  SELECT customer_id, customer_name, city, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC,
      customer_name DESC NULLS LAST, city DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM shop_customer_feed) WHERE rn = 1),
totals AS (
  SELECT c.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_spending
  FROM shop_transactions s JOIN current_customer c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name)
SELECT customer_id, customer_name, total_spending,
       CAST(RANK() OVER (ORDER BY total_spending DESC NULLS LAST) AS INTEGER) AS customer_rank
FROM totals
ORDER BY customer_rank, customer_id
