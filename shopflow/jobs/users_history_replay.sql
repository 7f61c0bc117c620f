-- One user version per (user, load), tie rule inside a load, chained by load time.
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, loaded_at
      ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST,
               city DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM raw_users)
  WHERE rn = 1)
SELECT user_id,
       CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') <= 1 THEN ''
            ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_name,
       upper(CASE WHEN strpos(name, ' ') = 0 THEN name ELSE substr(name, strpos(name, ' ') + 1) END) AS last_name,
       email,
       CASE WHEN gender = 'Male' THEN 'M' WHEN gender = 'Female' THEN 'F' ELSE 'U' END AS gender,
       city, signup_date, loaded_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) IS NULL AS is_current
FROM one
