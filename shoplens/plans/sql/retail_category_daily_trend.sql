-- Revenue per current category and sale date, with the sum over that day and the six calendar
-- days before it in the same category (a NULL date sums its own group), by category then date.
WITH current_product AS (
  SELECT product_id, product_name, category, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM shop_product_feed) WHERE rn = 1),
days AS (
  SELECT p.category, s.sale_date, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS day_revenue
  FROM shop_transactions s JOIN current_product p ON s.product_id = p.product_id
  GROUP BY p.category, s.sale_date)
SELECT d.category, d.sale_date, d.day_revenue,
       CAST((SELECT SUM(w.day_revenue) FROM days w
             WHERE w.category IS NOT DISTINCT FROM d.category
               AND ((d.sale_date IS NULL AND w.sale_date IS NULL)
                    OR (w.sale_date <= d.sale_date AND w.sale_date >= d.sale_date - 6)))
            AS DECIMAL(22,2)) AS moving_7day_revenue
FROM days d
ORDER BY d.category NULLS LAST, d.sale_date NULLS LAST
