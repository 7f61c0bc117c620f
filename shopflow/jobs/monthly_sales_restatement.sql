-- The order table as built at the end of every load month, summed by order month.
WITH months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS number
  FROM (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM raw_orders)),
built AS (
  SELECT m.month AS known_month, m.number, r.*, row_number() OVER (
    PARTITION BY m.month, r.order_id
    ORDER BY loaded_at DESC, user_id DESC NULLS LAST, order_date DESC NULLS LAST,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM months m JOIN raw_orders r ON r.loaded_at < m.month + INTERVAL 1 MONTH),
views AS (
  SELECT known_month, number, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders, sum(total_amount) AS total,
         sum(total_amount) FILTER (WHERE trim(upper(order_status)) IN ('CANCELLED', 'RETURNED')) AS void_total
  FROM built WHERE rn = 1 AND order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT v.known_month, v.order_month, v.orders, v.total, v.void_total, v.total - p.total AS change
FROM views v LEFT JOIN views p ON p.order_month = v.order_month AND p.number = v.number - 1
