-- uses: csv_field_split
-- Typed raw order_items rows of every order_items/ landing file without a bad or overlong value.
WITH t AS (
  SELECT object_id, line_no,
         f1 AS order_item_id,
         f2 AS order_id,
         f3 AS product_id,
         f4 AS user_id,
         CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS item_price,
         (f1 IS NULL OR length(f1) <= 10)
         AND (f2 IS NULL OR length(f2) <= 10)
         AND (f3 IS NULL OR length(f3) <= 10)
         AND (f4 IS NULL OR length(f4) <= 10)
         AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END) IS NOT NULL)
         AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL) AS ok
  FROM csv_field_split WHERE starts_with(object_id, 'order_items/'))
SELECT order_item_id, order_id, product_id, user_id, quantity, item_price, item_price AS item_total, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS loaded_at
FROM t WHERE object_id NOT IN (SELECT object_id FROM t WHERE NOT ok)
