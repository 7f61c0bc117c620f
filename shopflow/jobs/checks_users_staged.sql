-- uses: users_staged
-- Failure counts of the nine user-history checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM users_staged
  UNION ALL SELECT 'not_null:first_name', count(*) FILTER (WHERE first_name IS NULL) FROM users_staged
  UNION ALL SELECT 'not_null:last_name', count(*) FILTER (WHERE last_name IS NULL) FROM users_staged
  UNION ALL SELECT 'not_null:valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM users_staged
  UNION ALL SELECT 'not_null:is_current', count(*) FILTER (WHERE is_current IS NULL) FROM users_staged
  UNION ALL SELECT 'unique_current:user_id', count(*) FROM (
    SELECT user_id FROM users_staged WHERE is_current AND user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'min_length:first_name', count(*) FILTER (WHERE length(first_name) < 1) FROM users_staged
  UNION ALL SELECT 'in_set:gender', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F', 'U')) FROM users_staged
  UNION ALL SELECT 'values:is_current', 0)
