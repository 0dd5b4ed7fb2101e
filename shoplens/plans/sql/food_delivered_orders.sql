-- Orders whose status is exactly Delivered.
SELECT order_id, customer_id, food_id, quantity, order_date, status, total_amount
FROM food_order_feed WHERE status = 'Delivered'
