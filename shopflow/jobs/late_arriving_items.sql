-- Lines first loaded before their order header, or whose header never arrived.
WITH i AS (SELECT order_id, order_item_id, min(loaded_at) AS item_loaded_at FROM raw_order_items
           WHERE order_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT order_id, min(loaded_at) AS order_loaded_at FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.item_loaded_at, o.order_loaded_at,
       CAST(floor((epoch_us(o.order_loaded_at) - epoch_us(i.item_loaded_at)) / 60000000) AS BIGINT) AS wait_minutes
FROM i LEFT JOIN o ON i.order_id = o.order_id
WHERE o.order_loaded_at IS NULL OR o.order_loaded_at > i.item_loaded_at
