-- uses: time_between_orders_per_user, users_dim
-- Failure counts of the seven time-between-orders checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failures
    FROM time_between_orders_per_user
  UNION ALL SELECT 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM time_between_orders_per_user
  UNION ALL SELECT 'unique:order_id', count(*) FROM (
    SELECT order_id FROM time_between_orders_per_user WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'parent:user_id', count(*) FROM time_between_orders_per_user t
    WHERE t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users_dim d WHERE d.user_id = t.user_id)
  UNION ALL SELECT 'min0:days_between_orders', CASE WHEN min(days_between_orders) < 0 THEN 1 ELSE 0 END
    FROM time_between_orders_per_user
  UNION ALL SELECT 'gap_set:days_between_orders', count(*) FILTER (
    WHERE next_order_date IS NOT NULL AND days_between_orders IS NULL) FROM time_between_orders_per_user
  UNION ALL SELECT 'next_set:next_order_date', count(*) FILTER (
    WHERE days_between_orders > 0 AND next_order_date IS NULL) FROM time_between_orders_per_user)
