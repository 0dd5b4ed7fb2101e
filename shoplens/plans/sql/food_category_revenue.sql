-- Revenue per menu category, each order in its own item's category.
SELECT m.category, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_cat_revenue
FROM food_order_feed o JOIN food_menu_feed m ON o.food_id = m.food_id
GROUP BY m.category
ORDER BY total_cat_revenue DESC NULLS LAST, category NULLS LAST
