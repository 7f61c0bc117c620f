-- Each user's newest row loaded by 2026-02-15 00:00 UTC, with the staged derivations.
SELECT user_id,
       CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') <= 1 THEN ''
            ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_name,
       upper(CASE WHEN strpos(name, ' ') = 0 THEN name ELSE substr(name, strpos(name, ' ') + 1) END) AS last_name,
       email,
       CASE WHEN gender = 'Male' THEN 'M' WHEN gender = 'Female' THEN 'F' ELSE 'U' END AS gender,
       city, signup_date, loaded_at AS valid_from
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY loaded_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST,
             city DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM raw_users WHERE loaded_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
WHERE rn = 1
