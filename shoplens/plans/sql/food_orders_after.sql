-- Orders after midnight starting 2030-07-12 with the customer's name, oldest first.
WITH named_customer AS (
  SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_name DESC NULLS LAST,
      last_name DESC NULLS LAST) AS rn
    FROM food_customer_feed) WHERE rn = 1)
SELECT o.order_id, c.customer_name, o.order_date, o.status, o.total_amount
FROM food_order_feed o JOIN named_customer c ON o.customer_id = c.customer_id
WHERE o.order_date > TIMESTAMP '2030-07-12 00:00:00'
ORDER BY o.order_date
