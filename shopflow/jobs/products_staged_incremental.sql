-- Delta of a product history run: new versions plus touched products' former current versions.
WITH one AS (
  SELECT product_id, product_name, upper(category) AS product_category, brand AS product_brand, price,
         CAST(floor(rating) AS DECIMAL(2,0)) AS rating, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, loaded_at
      ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
               price DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM raw_products)
  WHERE rn = 1),
mark AS (SELECT max(loaded_at) AS m FROM raw_products WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
old AS (SELECT * FROM one WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
old_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) AS rk FROM old)
  WHERE rk = 1),
new AS (SELECT * FROM one WHERE (SELECT m FROM mark) IS NULL OR loaded_at > (SELECT m FROM mark)),
u AS (
  SELECT * FROM new
  UNION ALL
  SELECT product_id, product_name, product_category, product_brand, price, rating, loaded_at
  FROM old_current c
  WHERE EXISTS (SELECT 1 FROM new n WHERE n.product_id IS NOT DISTINCT FROM c.product_id))
SELECT *, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) IS NULL AS is_current
FROM u
