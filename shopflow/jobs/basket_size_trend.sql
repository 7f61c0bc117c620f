-- uses: order_items_fact, orders_staged, users_dim
-- Baskets by month and the buyer's tier.
WITH baskets AS (
  SELECT f.order_id, any_value(o.user_id) AS user_id, CAST(date_trunc('month', any_value(o.order_date)) AS DATE) AS month,
         count(*) AS lines, sum(f.quantity) AS units
  FROM order_items_fact f JOIN orders_staged o ON f.order_id = o.order_id
  WHERE o.order_date IS NOT NULL GROUP BY f.order_id)
SELECT b.month, u.tier, count(*) AS orders, CAST(sum(b.lines) AS BIGINT) AS lines, CAST(coalesce(sum(b.units), 0) AS BIGINT) AS units,
       sum(b.lines) / count(*) AS lines_per_order, coalesce(sum(b.units), 0) / count(*) AS units_per_order,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month) AS order_share
FROM baskets b LEFT JOIN users_dim u ON b.user_id = u.user_id GROUP BY b.month, u.tier
