WITH b AS (
  SELECT DISTINCT customer_id, product_id FROM shop_transactions
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS customers FROM b GROUP BY product_id),
both_of AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
  GROUP BY ALL)
SELECT product_a, product_b, a.customers AS customers_a, z.customers AS customers_b, customers_both,
       customers_both * n / (CAST(a.customers AS DOUBLE) * z.customers) AS lift
FROM both_of JOIN p a ON a.product_id = product_a JOIN p z ON z.product_id = product_b, n
WHERE 100 * customers_both >= n
