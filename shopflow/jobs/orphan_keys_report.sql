-- uses: order_items_staged, orders_staged, order_items_fact
-- References that point nowhere.
SELECT 'item_without_order' AS issue, count(*) AS row_count FROM order_items_staged i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_staged o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'item_without_product', count(*) FROM order_items_staged i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'order_without_user', count(*) FROM orders_staged o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_users u WHERE u.user_id = o.user_id)
UNION ALL
SELECT 'item_user_mismatch', count(*) FROM order_items_fact f JOIN orders_staged o ON f.order_id = o.order_id
WHERE f.user_id IS NOT NULL AND o.user_id IS NOT NULL AND f.user_id <> o.user_id
