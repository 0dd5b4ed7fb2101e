-- Revenue of each product beside its value at the list price valid on each sale date.
WITH prices AS (
  SELECT product_id, feed_date, max(price) AS price FROM shop_product_feed GROUP BY product_id, feed_date
)
SELECT s.product_id, count(*) AS sale_rows, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS list_revenue
FROM shop_transactions s ASOF JOIN prices p ON s.product_id = p.product_id AND s.sale_date >= p.feed_date
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
GROUP BY s.product_id
