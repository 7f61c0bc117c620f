-- uses: order_items_fact
-- Per (user, order): lines, next order date within the user, calendar days until it.
WITH s AS (
  SELECT user_id, order_id, count(*) AS orders_items_count, max(order_date) AS order_date
  FROM order_items_fact GROUP BY user_id, order_id),
n AS (
  SELECT *, lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS LAST, order_id ASC NULLS LAST)
         AS next_order_date
  FROM s)
SELECT user_id, order_id, orders_items_count, order_date, next_order_date,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(coalesce(next_order_date, order_date) AS DATE)) AS INTEGER)
         AS days_between_orders
FROM n
