WITH m AS (SELECT DISTINCT CAST(date_trunc('month', feed_date) AS DATE) AS known_month FROM shop_transactions),
v AS (
  SELECT known_month, sale_date, total_amount,
         row_number() OVER (PARTITION BY known_month, sale_id ORDER BY feed_date DESC, sale_date DESC NULLS LAST,
                            total_amount DESC NULLS LAST) AS place
  FROM shop_transactions JOIN m ON date_trunc('month', feed_date) <= known_month)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, known_month, count(*) AS sales,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM v WHERE place = 1 GROUP BY ALL
