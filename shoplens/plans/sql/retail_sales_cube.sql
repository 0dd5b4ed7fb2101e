-- Every subtotal of the sales report by month, branch city, category and membership.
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
    FROM shop_branch_feed) WHERE rn = 1),
report AS (
  SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month, b.city AS branch_city, p.category, c.membership,
         s.customer_id, s.quantity, s.total_amount
  FROM shop_transactions s
  JOIN current_customer c ON s.customer_id = c.customer_id
  JOIN current_product p ON s.product_id = p.product_id
  JOIN current_branch b ON s.branch_id = b.branch_id)
SELECT concat_ws(',', CASE WHEN grouping(sale_month) = 0 THEN 'sale_month' END, CASE WHEN grouping(branch_city) = 0 THEN 'branch_city' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(membership) = 0 THEN 'membership' END) AS grouped_by,
       sale_month, branch_city, category, membership, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers
FROM report GROUP BY CUBE (sale_month, branch_city, category, membership)
