-- The product with the greatest revenue in each category, ties to the smallest id.
WITH current_product AS (
  SELECT product_id, product_name, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM shop_product_feed) WHERE rn = 1),
totals AS (
  SELECT p.product_id, p.product_name, p.category, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM shop_transactions s JOIN current_product p ON s.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category)
SELECT product_id, product_name, category, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST, product_id) AS rn
  FROM totals) WHERE rn = 1
