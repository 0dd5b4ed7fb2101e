-- Each sale with its current customer, product and branch in one wide row.
WITH current_customer AS (
  SELECT customer_id, customer_name, city, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC,
      customer_name DESC NULLS LAST, city DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM shop_customer_feed) WHERE rn = 1), current_product AS (
  SELECT product_id, product_name, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM shop_product_feed) WHERE rn = 1), current_branch AS (
  SELECT branch_id, branch_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY feed_date DESC,
      branch_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM shop_branch_feed) WHERE rn = 1)
SELECT s.sale_id, s.sale_date, c.customer_id, c.customer_name, c.membership,
       p.product_id, p.product_name, p.category, p.price,
       b.branch_id, b.branch_name, b.city AS branch_city, s.quantity, s.total_amount
FROM shop_transactions s
JOIN current_customer c ON s.customer_id = c.customer_id
JOIN current_product p ON s.product_id = p.product_id
JOIN current_branch b ON s.branch_id = b.branch_id
