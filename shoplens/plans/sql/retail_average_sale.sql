-- Every sale with the overall average amount, rounded half up to six places (exact integer arithmetic).
WITH stats AS (
  SELECT CAST(SUM(CAST(total_amount * 100 AS HUGEINT)) AS HUGEINT) AS cents, COUNT(total_amount) AS n
  FROM shop_transactions),
micros AS (
  SELECT CASE WHEN n = 0 THEN NULL
              WHEN cents >= 0 THEN (cents * 20000 + n) // (2 * n)
              ELSE -((-cents * 20000 + n) // (2 * n)) END AS m
  FROM stats),
avg_text AS (
  SELECT CASE WHEN m IS NULL THEN NULL ELSE
    (CASE WHEN m < 0 THEN '-' ELSE '' END) || CAST(abs(m) // 1000000 AS VARCHAR) || '.' ||
    lpad(CAST(abs(m) % 1000000 AS VARCHAR), 6, '0') END AS t
  FROM micros)
SELECT s.sale_id, s.sale_date, s.total_amount, CAST(a.t AS DECIMAL(16,6)) AS average_sale_amount
FROM shop_transactions s CROSS JOIN avg_text a
ORDER BY s.sale_date NULLS LAST
