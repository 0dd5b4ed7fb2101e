-- Revenue per current branch, highest first.
WITH current_branch AS (
  SELECT branch_id, branch_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY feed_date DESC,
      branch_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM shop_branch_feed) WHERE rn = 1)
SELECT b.branch_id, b.branch_name, b.city, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_transactions s JOIN current_branch b ON s.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.city
ORDER BY total_revenue DESC NULLS LAST, branch_id
