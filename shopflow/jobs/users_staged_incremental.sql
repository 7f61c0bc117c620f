-- Delta of a user history run: newest new row per user plus its former current row, closed.
WITH norm AS (
  SELECT user_id,
         CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') <= 1 THEN ''
              ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_name,
         upper(CASE WHEN strpos(name, ' ') = 0 THEN name ELSE substr(name, strpos(name, ' ') + 1) END) AS last_name,
         email,
         CASE WHEN gender = 'Male' THEN 'M' WHEN gender = 'Female' THEN 'F' ELSE 'U' END AS gender,
         city, signup_date, loaded_at,
         row_number() OVER (
           PARTITION BY user_id, loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
           ORDER BY loaded_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST,
                    city DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM raw_users),
mark AS (SELECT max(loaded_at) AS m FROM raw_users WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
old_current AS (SELECT * EXCLUDE (rn) FROM norm WHERE rn = 1 AND loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
new AS (
  SELECT * EXCLUDE (rn) FROM norm
  WHERE rn = 1 AND loaded_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND loaded_at > coalesce((SELECT m FROM mark), TIMESTAMPTZ '1900-01-01 00:00:00+00')),
u AS (
  SELECT * FROM new
  UNION ALL
  SELECT * FROM old_current c WHERE EXISTS (SELECT 1 FROM new n WHERE n.user_id IS NOT DISTINCT FROM c.user_id))
SELECT *, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) IS NULL AS is_current
FROM u
