-- uses: orders_staged
-- First report of each order in each status.
SELECT o.order_id, o.user_id, o.order_date, m.* EXCLUDE (order_id),
       CAST(floor((epoch_us(shipped_at) - epoch_us(processing_at)) / 60000000) AS BIGINT) AS minutes_to_ship,
       CAST(floor((epoch_us(completed_at) - epoch_us(shipped_at)) / 60000000) AS BIGINT) AS minutes_to_complete
FROM orders_staged o JOIN (
  SELECT order_id,
         min(loaded_at) FILTER (WHERE upper(trim(order_status)) = 'PROCESSING') AS processing_at,
         min(loaded_at) FILTER (WHERE upper(trim(order_status)) = 'SHIPPED') AS shipped_at,
         min(loaded_at) FILTER (WHERE upper(trim(order_status)) = 'COMPLETED') AS completed_at,
         min(loaded_at) FILTER (WHERE upper(trim(order_status)) = 'CANCELLED') AS cancelled_at,
         min(loaded_at) FILTER (WHERE upper(trim(order_status)) = 'RETURNED') AS returned_at
  FROM raw_orders GROUP BY order_id) m ON o.order_id = m.order_id
