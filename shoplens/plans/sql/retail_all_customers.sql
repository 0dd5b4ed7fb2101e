-- Current customer dimension: the latest delivered row per customer id.
WITH current_customer AS (
  SELECT customer_id, customer_name, city, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC,
      customer_name DESC NULLS LAST, city DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM shop_customer_feed) WHERE rn = 1)
SELECT customer_id, customer_name, city, membership FROM current_customer
