-- uses: orders_staged
-- Failure counts of the six order-table checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM orders_staged
  UNION ALL SELECT 'not_null:loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM orders_staged
  UNION ALL SELECT 'unique:order_id', count(*) FROM (
    SELECT order_id FROM orders_staged WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'in_set:order_status', count(*) FILTER (
    WHERE order_status IS NULL OR order_status NOT IN ('COMPLETED', 'PROCESSING', 'CANCELLED', 'RETURNED', 'SHIPPED'))
    FROM orders_staged
  UNION ALL SELECT 'regex:order_status', count(*) FILTER (
    WHERE order_status IS NOT NULL AND NOT regexp_full_match(order_status, '[A-Z_]+')) FROM orders_staged
  UNION ALL SELECT 'min0:total_amount', count(*) FILTER (
    WHERE order_status IS NOT NULL AND order_status <> 'CANCELLED' AND total_amount < 0) FROM orders_staged)
