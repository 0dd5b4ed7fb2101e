-- Spend per matched customer id, unordered.
WITH named_customer AS (
  SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_name DESC NULLS LAST,
      last_name DESC NULLS LAST) AS rn
    FROM food_customer_feed) WHERE rn = 1)
SELECT c.customer_id, c.customer_name, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_amount_spent
FROM food_order_feed o JOIN named_customer c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
