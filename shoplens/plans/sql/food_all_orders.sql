-- Every order row as stored.
SELECT order_id, customer_id, food_id, quantity, order_date, status, total_amount FROM food_order_feed
