-- Customers of each first-purchase month who bought again in each later month, and their revenue.
WITH dated AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, total_amount
  FROM shop_transactions WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohort AS (
  SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM dated JOIN cohort USING (customer_id) GROUP BY cohort_month, month
