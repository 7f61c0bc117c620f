-- Consecutive (from, to) status pairs over each order's loads.
WITH one AS (
  SELECT order_id, loaded_at, upper(trim(order_status)) AS status FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, loaded_at
      ORDER BY user_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
               total_amount DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
seq AS (
  SELECT lag(status) OVER (PARTITION BY order_id ORDER BY loaded_at) AS from_status, status AS to_status,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS k
  FROM one)
SELECT from_status, to_status, count(*) AS transitions FROM seq WHERE k > 1 GROUP BY 1, 2
