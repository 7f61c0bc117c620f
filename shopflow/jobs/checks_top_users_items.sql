-- uses: top_users_items_by_tier, products_dim
-- Failure counts of the six top-spenders checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM top_users_items_by_tier
  UNION ALL SELECT 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM top_users_items_by_tier
  UNION ALL SELECT 'not_null:ranked', count(*) FILTER (WHERE ranked IS NULL) FROM top_users_items_by_tier
  UNION ALL SELECT 'range:ranked', count(*) FILTER (WHERE ranked < 1 OR ranked > 5) FROM top_users_items_by_tier
  UNION ALL SELECT 'values:tier', count(DISTINCT tier) FILTER (
    WHERE tier NOT IN ('GOLD', 'SILVER', 'BRONZE', 'NEW MEMBER')) FROM top_users_items_by_tier
  UNION ALL SELECT 'parent:product_id', count(*) FROM top_users_items_by_tier t
    WHERE t.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_dim p WHERE p.product_id = t.product_id))
