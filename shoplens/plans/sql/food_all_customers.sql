-- Every food customer row as stored.
SELECT customer_id, first_name, last_name, email, phone, address FROM food_customer_feed
