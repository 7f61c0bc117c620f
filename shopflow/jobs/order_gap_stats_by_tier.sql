-- uses: time_between_orders_per_user, users_dim
-- Gaps between orders per buyer tier.
SELECT d.tier, count(*) AS gaps, avg(CAST(t.days_between_orders AS DOUBLE)) AS avg_days,
       max(t.days_between_orders) AS max_days,
       avg(CASE WHEN t.days_between_orders = 0 THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM time_between_orders_per_user t LEFT JOIN users_dim d ON t.user_id = d.user_id
WHERE t.next_order_date IS NOT NULL AND t.days_between_orders IS NOT NULL
GROUP BY 1
