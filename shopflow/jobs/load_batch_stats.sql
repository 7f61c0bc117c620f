-- Rows, distinct complete keys and rows with a NULL key part per raw table and load.
SELECT 'raw_users' AS table_name, loaded_at, count(*) AS rows, count(DISTINCT user_id) AS distinct_keys,
       count(*) FILTER (WHERE user_id IS NULL) AS null_keys FROM raw_users GROUP BY loaded_at
UNION ALL
SELECT 'raw_products', loaded_at, count(*), count(DISTINCT product_id),
       count(*) FILTER (WHERE product_id IS NULL) FROM raw_products GROUP BY loaded_at
UNION ALL
SELECT 'raw_orders', loaded_at, count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders GROUP BY loaded_at
UNION ALL
SELECT 'raw_order_items', loaded_at, count(*),
       count(DISTINCT CASE WHEN order_item_id IS NOT NULL AND order_id IS NOT NULL THEN order_item_id || '|' || order_id END),
       count(*) FILTER (WHERE order_item_id IS NULL OR order_id IS NULL) FROM raw_order_items GROUP BY loaded_at
