-- Delta of an item run: order_items_staged rules over rows loaded strictly after the target's mark.
WITH mark AS (
  SELECT max(loaded_at) AS m FROM raw_order_items WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
src AS (SELECT * FROM raw_order_items WHERE (SELECT m FROM mark) IS NULL OR loaded_at > (SELECT m FROM mark))
SELECT order_item_id, order_id, product_id, user_id, quantity, item_price, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_item_id, order_id
    ORDER BY loaded_at DESC, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
             quantity DESC NULLS LAST, item_price DESC NULLS LAST, item_total DESC NULLS LAST) AS rn
  FROM src)
WHERE rn = 1
