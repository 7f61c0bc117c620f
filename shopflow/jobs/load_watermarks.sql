-- Latest load stamp, number of loads and rows per raw table.
SELECT 'raw_users' AS table_name, max(loaded_at) AS max_loaded_at, count(DISTINCT loaded_at) AS loads, count(*) AS row_count FROM raw_users
UNION ALL SELECT 'raw_products', max(loaded_at), count(DISTINCT loaded_at), count(*) FROM raw_products
UNION ALL SELECT 'raw_orders', max(loaded_at), count(DISTINCT loaded_at), count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', max(loaded_at), count(DISTINCT loaded_at), count(*) FROM raw_order_items
