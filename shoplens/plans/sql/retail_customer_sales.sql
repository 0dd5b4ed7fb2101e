-- Spend per current customer, highest first.
WITH current_customer AS (
  SELECT customer_id, customer_name, city, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC,
      customer_name DESC NULLS LAST, city DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM shop_customer_feed) WHERE rn = 1)
SELECT c.customer_id, c.customer_name, c.membership, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_spending
FROM shop_transactions s JOIN current_customer c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.membership
ORDER BY total_spending DESC NULLS LAST, customer_id
