-- Revenue per order status exactly as stored.
SELECT status AS order_status, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM food_order_feed
GROUP BY status
ORDER BY total_revenue DESC NULLS LAST, order_status NULLS LAST
