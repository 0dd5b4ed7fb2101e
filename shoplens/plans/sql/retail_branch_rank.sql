-- Branches ranked by sales; ties share a rank and leave a gap.
WITH current_branch AS (
  SELECT branch_id, branch_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY feed_date DESC,
      branch_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM shop_branch_feed) WHERE rn = 1),
totals AS (
  SELECT b.branch_id, b.branch_name, CAST(SUM(s.total_amount) AS DECIMAL(22,2)) AS total_sales
  FROM shop_transactions s JOIN current_branch b ON s.branch_id = b.branch_id
  GROUP BY b.branch_id, b.branch_name)
SELECT branch_id, branch_name, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS branch_rank
FROM totals
ORDER BY branch_rank, branch_id
