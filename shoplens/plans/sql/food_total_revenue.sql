-- Revenue over every order, cancelled ones included.
SELECT CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue FROM food_order_feed
