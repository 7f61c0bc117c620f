-- uses: users_dim, orders_staged
-- Buyers per tier and those with a second order within 30 days of their first.
WITH dated AS (SELECT user_id, order_date FROM orders_staged WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT user_id, min(order_date) AS first_order FROM dated GROUP BY 1),
early AS (
  SELECT d.user_id, count(*) FILTER (WHERE d.order_date <= f.first_order + INTERVAL 30 DAY) AS early_orders
  FROM dated d JOIN first f ON d.user_id = f.user_id GROUP BY 1)
SELECT t.tier, count(*) AS buyers, count(*) FILTER (WHERE e.early_orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE e.early_orders >= 2) / count(*) AS repeat_rate
FROM early e LEFT JOIN (SELECT user_id, tier FROM users_dim WHERE user_id IS NOT NULL) t ON e.user_id = t.user_id
GROUP BY 1
