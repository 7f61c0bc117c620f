-- uses: products_dim
-- Failure counts of the four product-dimension checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:product_hash_id' AS check_name, count(*) FILTER (WHERE product_hash_id IS NULL) AS failures FROM products_dim
  UNION ALL SELECT 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products_dim
  UNION ALL SELECT 'not_null:valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM products_dim
  UNION ALL SELECT 'unique:product_hash_id', count(*) FROM (
    SELECT product_hash_id FROM products_dim WHERE product_hash_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
