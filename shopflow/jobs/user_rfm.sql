-- uses: users_dim, orders_staged
-- Recency, frequency and monetary value per current user.
SELECT d.user_id, o.last_order_date,
       CAST(date_diff('day', CAST(o.last_order_date AS DATE), DATE '2026-04-01') AS INTEGER) AS recency_days,
       coalesce(o.frequency, 0) AS frequency, d.total_amount AS monetary
FROM users_dim d
LEFT JOIN (SELECT user_id, max(order_date) AS last_order_date, count(*) AS frequency
           FROM orders_staged WHERE user_id IS NOT NULL GROUP BY user_id) o ON d.user_id = o.user_id
