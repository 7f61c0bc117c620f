-- uses: users_dim, orders_staged
-- Distinct active buyers per signup-month cohort and month offset.
WITH u AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM users_dim WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
act AS (
  SELECT u.cohort_month,
         CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER)
           AS month_offset,
         o.user_id
  FROM orders_staged o JOIN u ON o.user_id = u.user_id
  WHERE o.order_date IS NOT NULL)
SELECT a.cohort_month, a.month_offset, s.cohort_size, count(DISTINCT a.user_id) AS active_users
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
WHERE a.month_offset >= 0
GROUP BY 1, 2, 3
