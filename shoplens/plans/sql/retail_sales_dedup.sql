-- The latest delivered version of each sale.
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount, feed_date FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY feed_date DESC, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, branch_id DESC NULLS LAST, quantity DESC NULLS LAST,
    sale_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM shop_transactions) WHERE rn = 1
