-- uses: csv_field_split
-- Per landing file of the four feeds: data lines, bad lines, first bad line and whether it loads.
WITH files AS (
  SELECT DISTINCT object_id,
         CASE WHEN starts_with(object_id, 'products/') THEN 'products'
              WHEN starts_with(object_id, 'users/') THEN 'users'
              WHEN starts_with(object_id, 'orders/') THEN 'orders'
              WHEN starts_with(object_id, 'order_items/') THEN 'order_items' END AS feed
  FROM landing_lines),
v AS (
  SELECT object_id, line_no,
         CASE WHEN starts_with(object_id, 'products/') THEN (f1 IS NULL OR length(f1) <= 10) AND (f2 IS NULL OR length(f2) <= 255) AND (f3 IS NULL OR length(f3) <= 100) AND (f4 IS NULL OR length(f4) <= 100) AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL) AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(3,2)) END) IS NOT NULL)
              WHEN starts_with(object_id, 'users/') THEN (f1 IS NULL OR length(f1) <= 10) AND (f2 IS NULL OR length(f2) <= 255) AND (f3 IS NULL OR length(f3) <= 100) AND (f4 IS NULL OR length(f4) <= 20) AND (f5 IS NULL OR length(f5) <= 50) AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN TRY_CAST(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) IS NOT NULL)
              WHEN starts_with(object_id, 'orders/') THEN (f1 IS NULL OR length(f1) <= 10) AND (f2 IS NULL OR length(f2) <= 10) AND (f3 IS NULL OR (CASE WHEN regexp_full_match(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})') AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) AS INT) < 24 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) AS INT) < 60 AND CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS INT) < 60 THEN TRY_CAST(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 1) || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 2), 2, '0') || '-' || lpad(regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 3), 2, '0') || ' ' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 4) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 5) || ':' || regexp_extract(f3, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 6) AS TIMESTAMP) END) IS NOT NULL) AND (f4 IS NULL OR length(f4) <= 30) AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f5 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL)
              WHEN starts_with(object_id, 'order_items/') THEN (f1 IS NULL OR length(f1) <= 10) AND (f2 IS NULL OR length(f2) <= 10) AND (f3 IS NULL OR length(f3) <= 10) AND (f4 IS NULL OR length(f4) <= 10) AND (f5 IS NULL OR (CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END) IS NOT NULL) AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(f6 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL) END AS ok
  FROM csv_field_split),
s AS (SELECT object_id, count(*) AS data_lines, count(*) FILTER (WHERE NOT ok) AS bad_lines,
             min(line_no) FILTER (WHERE NOT ok) AS first_bad_line FROM v GROUP BY 1)
SELECT f.feed, f.object_id, coalesce(s.data_lines, 0) AS data_lines, coalesce(s.bad_lines, 0) AS bad_lines,
       CAST(s.first_bad_line AS INTEGER) AS first_bad_line, coalesce(s.bad_lines, 0) = 0 AS accepted
FROM files f LEFT JOIN s ON f.object_id = s.object_id
WHERE f.feed IS NOT NULL
