-- uses: products_staged
-- Product versions in force at 2026-02-15 00:00 UTC.
SELECT product_id, product_name, product_category, product_brand, price, rating, valid_from
FROM products_staged
WHERE valid_from <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-02-15 00:00:00+00')
