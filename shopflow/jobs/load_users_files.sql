-- uses: csv_field_split
-- Typed raw users rows of every users/ landing file without a bad or overlong value.
WITH t AS (
  SELECT object_id, line_no,
         f1 AS user_id,
         f2 AS name,
         f3 AS email,
         f4 AS gender,
         f5 AS city,
         CASE WHEN regexp_full_match(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN TRY_CAST(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS signup_date,
         (f1 IS NULL OR length(f1) <= 10)
         AND (f2 IS NULL OR length(f2) <= 255)
         AND (f3 IS NULL OR length(f3) <= 100)
         AND (f4 IS NULL OR length(f4) <= 20)
         AND (f5 IS NULL OR length(f5) <= 50)
         AND (f6 IS NULL OR (CASE WHEN regexp_full_match(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN TRY_CAST(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(f6, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) IS NOT NULL) AS ok
  FROM csv_field_split WHERE starts_with(object_id, 'users/'))
SELECT user_id, name, email, gender, city, signup_date, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS loaded_at
FROM t WHERE object_id NOT IN (SELECT object_id FROM t WHERE NOT ok)
