-- Product history: one version per (product, stamp) with its validity interval.
SELECT product_id, product_name, upper(category) AS product_category, brand AS product_brand, price,
       CAST(floor(rating) AS DECIMAL(2,0)) AS rating, loaded_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id, loaded_at
    ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
             price DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM raw_products)
WHERE rn = 1
