-- uses: checks_orders_staged, checks_products_staged, checks_users_staged, checks_order_items_fact, checks_products_dim, checks_users_dim, checks_time_between_orders, checks_top_users_items
-- All declared checks, each tagged with the relation it checks.
SELECT 'orders_staged' AS table_name, * FROM checks_orders_staged
UNION ALL SELECT 'products_staged', * FROM checks_products_staged
UNION ALL SELECT 'users_staged', * FROM checks_users_staged
UNION ALL SELECT 'order_items_fact', * FROM checks_order_items_fact
UNION ALL SELECT 'products_dim', * FROM checks_products_dim
UNION ALL SELECT 'users_dim', * FROM checks_users_dim
UNION ALL SELECT 'time_between_orders_per_user', * FROM checks_time_between_orders
UNION ALL SELECT 'top_users_items_by_tier', * FROM checks_top_users_items
