-- Current product dimension: the latest delivered row per product id.
WITH current_product AS (
  SELECT product_id, product_name, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM shop_product_feed) WHERE rn = 1)
SELECT product_id, product_name, category, price FROM current_product
