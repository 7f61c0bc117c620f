-- uses: users_dim
-- Failure counts of the eight user-dimension checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM users_dim
  UNION ALL SELECT 'unique:user_id', count(*) FROM (
    SELECT user_id FROM users_dim WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'in_set:tier', count(*) FILTER (
    WHERE tier IS NULL OR tier NOT IN ('GOLD', 'SILVER', 'BRONZE', 'NEW MEMBER')) FROM users_dim
  UNION ALL SELECT 'min0:total_amount', CASE WHEN min(total_amount) < 0 THEN 1 ELSE 0 END FROM users_dim
  UNION ALL SELECT 'tier:GOLD', count(*) FILTER (WHERE tier = 'GOLD' AND total_amount < 500) FROM users_dim
  UNION ALL SELECT 'tier:SILVER', count(*) FILTER (
    WHERE tier = 'SILVER' AND (total_amount < 200 OR total_amount > 499.99)) FROM users_dim
  UNION ALL SELECT 'tier:BRONZE', count(*) FILTER (
    WHERE tier = 'BRONZE' AND (total_amount < 1 OR total_amount > 199.99)) FROM users_dim
  UNION ALL SELECT 'tier:NEW MEMBER', count(*) FILTER (
    WHERE tier = 'NEW MEMBER' AND (total_amount < 0 OR total_amount > 0)) FROM users_dim)
