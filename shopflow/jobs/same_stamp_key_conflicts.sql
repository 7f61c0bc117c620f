-- Keys with two or more distinct rows in one load.
SELECT 'raw_users' AS table_name, user_id AS key_1, CAST(NULL AS VARCHAR) AS key_2, loaded_at, count(*) AS variants
FROM (SELECT DISTINCT * FROM raw_users) GROUP BY user_id, loaded_at HAVING count(*) >= 2
UNION ALL
SELECT 'raw_products', product_id, NULL, loaded_at, count(*)
FROM (SELECT DISTINCT * FROM raw_products) GROUP BY product_id, loaded_at HAVING count(*) >= 2
UNION ALL
SELECT 'raw_orders', order_id, NULL, loaded_at, count(*)
FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY order_id, loaded_at HAVING count(*) >= 2
UNION ALL
SELECT 'raw_order_items', order_item_id, order_id, loaded_at, count(*)
FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_item_id, order_id, loaded_at HAVING count(*) >= 2
