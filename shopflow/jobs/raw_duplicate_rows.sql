-- Rows, distinct rows and exact copies per raw table.
SELECT 'raw_users' AS table_name, (SELECT count(*) FROM raw_users) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)) AS distinct_rows,
       (SELECT count(*) FROM raw_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)) AS duplicate_rows
UNION ALL
SELECT 'raw_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
UNION ALL
SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
UNION ALL
SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
       (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items))
