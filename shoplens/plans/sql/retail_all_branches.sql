-- Current branch dimension: the latest delivered row per branch id.
WITH current_branch AS (
  SELECT branch_id, branch_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY feed_date DESC,
      branch_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM shop_branch_feed) WHERE rn = 1)
SELECT branch_id, branch_name, city FROM current_branch
