-- uses: orders_staged, order_items_staged, products_staged, users_staged, order_items_fact, products_dim, users_dim, time_between_orders_per_user, top_users_items_by_tier
-- Every relation with its layer, kind and row count.
SELECT 'orders_staged' AS relation, 'staging' AS layer, 'table' AS kind, count(*) AS row_count FROM orders_staged
UNION ALL SELECT 'order_items_staged', 'staging', 'table', count(*) FROM order_items_staged
UNION ALL SELECT 'products_staged', 'staging', 'table', count(*) FROM products_staged
UNION ALL SELECT 'users_staged', 'staging', 'table', count(*) FROM users_staged
UNION ALL SELECT 'order_items_fact', 'reporting', 'table', count(*) FROM order_items_fact
UNION ALL SELECT 'products_dim', 'reporting', 'view', count(*) FROM products_dim
UNION ALL SELECT 'users_dim', 'reporting', 'view', count(*) FROM users_dim
UNION ALL SELECT 'time_between_orders_per_user', 'mart', 'view', count(*) FROM time_between_orders_per_user
UNION ALL SELECT 'top_users_items_by_tier', 'mart', 'view', count(*) FROM top_users_items_by_tier
