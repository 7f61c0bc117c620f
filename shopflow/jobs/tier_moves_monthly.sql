-- uses: orders_staged, users_dim
-- Tiers of every buyer at the start and end of every month with orders, from all orders dated before each.
WITH dated AS (
  SELECT user_id, order_date, total_amount FROM orders_staged
  WHERE order_date IS NOT NULL AND user_id IN (SELECT user_id FROM users_dim WHERE user_id IS NOT NULL)),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM dated),
spend AS (
  SELECT m.month, d.user_id, sum(d.total_amount) FILTER (WHERE d.order_date < m.month) AS before, sum(d.total_amount) AS after
  FROM months m JOIN dated d ON d.order_date < m.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT month,
       CASE WHEN before >= 500 THEN 'GOLD' WHEN before >= 200 THEN 'SILVER' WHEN before > 0 THEN 'BRONZE' ELSE 'NEW MEMBER' END AS from_tier,
       CASE WHEN after >= 500 THEN 'GOLD' WHEN after >= 200 THEN 'SILVER' WHEN after > 0 THEN 'BRONZE' ELSE 'NEW MEMBER' END AS to_tier,
       count(*) AS users
FROM spend GROUP BY 1, 2, 3
