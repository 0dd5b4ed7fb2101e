-- Spend per customer id with no join; NULL id is a group.
SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_spending
FROM shop_transactions
GROUP BY customer_id
ORDER BY total_spending DESC NULLS LAST, customer_id NULLS LAST
