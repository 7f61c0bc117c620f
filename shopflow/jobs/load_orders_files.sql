-- uses: csv_field_split
-- Typed raw orders rows of every orders/ landing file without a bad or overlong value.
WITH t AS (
  SELECT object_id, line_no,
         f1 AS order_id,
         f2 AS user_id,
         CASE WHEN regexp_full_match(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})') AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) AS INT) < 24 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) AS INT) < 60 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS INT) < 60 THEN TRY_CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 1) || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 2), 2, '0') || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 3), 2, '0') || ' ' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS TIMESTAMP) END AS order_date,
         f4 AS order_status,
         CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS total_amount,
         (f1 IS NULL OR length(f1) <= 10)
         AND (f2 IS NULL OR length(f2) <= 10)
         AND (f3 IS NULL OR (CASE WHEN regexp_full_match(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})') AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) AS INT) < 24 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) AS INT) < 60 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS INT) < 60 THEN TRY_CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 1) || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 2), 2, '0') || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 3), 2, '0') || ' ' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS TIMESTAMP) END) IS NOT NULL)
         AND (f4 IS NULL OR length(f4) <= 30)
         AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL) AS ok
  FROM csv_field_split WHERE starts_with(object_id, 'orders/'))
SELECT order_id, user_id, order_date, order_status, total_amount, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS loaded_at
FROM t WHERE object_id NOT IN (SELECT object_id FROM t WHERE NOT ok)
