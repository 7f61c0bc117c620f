-- Delta of an order run: orders_staged rules over rows loaded strictly after the target's mark.
WITH mark AS (
  SELECT max(loaded_at) AS m FROM raw_orders WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
src AS (SELECT * FROM raw_orders WHERE (SELECT m FROM mark) IS NULL OR loaded_at > (SELECT m FROM mark))
SELECT order_id, user_id, order_date, upper(order_status) AS order_status, total_amount, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, user_id DESC NULLS LAST, order_date DESC NULLS LAST,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM src)
WHERE rn = 1
