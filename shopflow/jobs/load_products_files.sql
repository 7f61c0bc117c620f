-- uses: csv_field_split
-- Typed raw products rows of every products/ landing file without a bad or overlong value.
WITH t AS (
  SELECT object_id, line_no,
         f1 AS product_id,
         f2 AS product_name,
         f3 AS category,
         f4 AS brand,
         CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS price,
         CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(3,2)) END AS rating,
         (f1 IS NULL OR length(f1) <= 10)
         AND (f2 IS NULL OR length(f2) <= 255)
         AND (f3 IS NULL OR length(f3) <= 100)
         AND (f4 IS NULL OR length(f4) <= 100)
         AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL)
         AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(3,2)) END) IS NOT NULL) AS ok
  FROM csv_field_split WHERE starts_with(object_id, 'products/'))
SELECT product_id, product_name, category, brand, price, rating, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS loaded_at
FROM t WHERE object_id NOT IN (SELECT object_id FROM t WHERE NOT ok)
