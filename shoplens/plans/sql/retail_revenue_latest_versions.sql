-- As-loaded revenue beside the revenue of latest sale versions.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY feed_date DESC, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, branch_id DESC NULLS LAST, quantity DESC NULLS LAST,
      sale_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM shop_transactions) WHERE rn = 1)
SELECT (SELECT COUNT(*) FROM shop_transactions) AS loaded_rows,
       (SELECT COUNT(DISTINCT sale_id) FROM shop_transactions) AS distinct_sales,
       (SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) FROM shop_transactions) AS loaded_revenue,
       (SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) FROM latest) AS latest_revenue
