-- uses: order_items_fact, users_dim
-- Ten products with most units per buyer tier.
WITH t AS (
  SELECT d.tier, f.product_id, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
  FROM order_items_fact f LEFT JOIN users_dim d ON f.user_id = d.user_id
  WHERE f.product_id IS NOT NULL
  GROUP BY 1, 2)
SELECT tier, position, product_id, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tier ORDER BY units DESC, product_id ASC) AS INTEGER) AS position
  FROM t)
WHERE position <= 10
