-- Category revenue as written: every order paired with every menu row that has an id,
-- computed as grand total times the number of such menu rows per category.
WITH grand AS (SELECT SUM(total_amount) AS g, COUNT(*) AS n FROM food_order_feed),
items AS (SELECT category, COUNT(*) AS k FROM food_menu_feed WHERE food_id IS NOT NULL GROUP BY category)
SELECT i.category, CAST(g.g * i.k AS DECIMAL(20,2)) AS total_cat_revenue
FROM items i CROSS JOIN grand g WHERE g.n > 0
ORDER BY total_cat_revenue DESC NULLS LAST, category NULLS LAST
