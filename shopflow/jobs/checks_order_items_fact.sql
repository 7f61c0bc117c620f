-- uses: order_items_fact, orders_staged
-- Failure counts of the four fact checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:order_item_id' AS check_name, count(*) FILTER (WHERE order_item_id IS NULL) AS failures FROM order_items_fact
  UNION ALL SELECT 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items_fact
  UNION ALL SELECT 'unique:order_id,order_item_id', count(*) FROM (
    SELECT order_id, order_item_id FROM order_items_fact WHERE order_id IS NOT NULL OR order_item_id IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'parent:order_id', count(*) FROM order_items_fact f
    WHERE f.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_staged o WHERE o.order_id = f.order_id))
