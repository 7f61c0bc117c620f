-- uses: orders_staged, order_items_staged
-- Fact delta: staged items loaded after the fact's mark, with the refreshed order's date and status.
WITH mark AS (
  SELECT max(loaded_at) AS m FROM raw_order_items WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
SELECT o.order_date, o.order_status, i.order_item_id, i.order_id, i.product_id, i.user_id, i.quantity,
       i.item_price, i.loaded_at, CAST(i.item_price * i.quantity AS DECIMAL(31,2)) AS item_total
FROM order_items_staged i
LEFT JOIN orders_staged o ON i.order_id = o.order_id
WHERE (SELECT m FROM mark) IS NULL OR i.loaded_at > (SELECT m FROM mark)
