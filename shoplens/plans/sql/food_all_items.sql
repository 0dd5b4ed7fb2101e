-- Every menu row as stored.
SELECT food_id, name, description, price, category, availability FROM food_menu_feed
