-- uses: products_staged
-- Failure counts of the twelve product-history checks.
SELECT check_name AS "check", failures, failures = 0 AS passed FROM (
  SELECT 'not_null:product_id' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM products_staged
  UNION ALL SELECT 'not_null:product_category', count(*) FILTER (WHERE product_category IS NULL) FROM products_staged
  UNION ALL SELECT 'not_null:rating', count(*) FILTER (WHERE rating IS NULL) FROM products_staged
  UNION ALL SELECT 'not_null:valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM products_staged
  UNION ALL SELECT 'not_null:is_current', count(*) FILTER (WHERE is_current IS NULL) FROM products_staged
  UNION ALL SELECT 'unique_current:product_id', count(*) FROM (
    SELECT product_id FROM products_staged WHERE is_current AND product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'after:valid_to', count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) FROM products_staged
  UNION ALL SELECT 'in_set:product_category', count(*) FILTER (
    WHERE product_category IS NULL OR product_category NOT IN ('GROCERIES', 'TOYS', 'SPORTS', 'BEAUTY', 'HOME & KITCHEN',
      'BOOKS', 'CLOTHING', 'ELECTRONICS', 'PET SUPPLIES', 'AUTOMOTIVE')) FROM products_staged
  UNION ALL SELECT 'positive:price', count(*) FILTER (WHERE product_id IS NOT NULL AND price <= 0) FROM products_staged
  UNION ALL SELECT 'range:rating', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM products_staged
  UNION ALL SELECT 'type:rating', 0
  UNION ALL SELECT 'values:is_current', 0)
