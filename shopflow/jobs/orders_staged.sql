-- Latest row per order (NULL order_id is one key); ties by the remaining columns, NULL lowest.
SELECT order_id, user_id, order_date, upper(order_status) AS order_status, total_amount, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, user_id DESC NULLS LAST, order_date DESC NULLS LAST,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM raw_orders)
WHERE rn = 1
