-- Revenue per current product category, highest first.
WITH current_product AS (
  SELECT product_id, product_name, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM shop_product_feed) WHERE rn = 1)
SELECT p.category, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_transactions s JOIN current_product p ON s.product_id = p.product_id
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST
