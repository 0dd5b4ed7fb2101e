WITH c AS (
  SELECT customer_id, max(sale_date) AS last_sale_date, count(DISTINCT sale_id) AS purchases,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spending
  FROM shop_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_sale_date, purchases, total_spending,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale_date NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spending NULLS FIRST) - 1) // count(*) OVER () AS INT) AS spending_score
FROM c
