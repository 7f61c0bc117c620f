-- Latest row per (order_item_id, order_id); NULLs are key values; the raw total is dropped.
SELECT order_item_id, order_id, product_id, user_id, quantity, item_price, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_item_id, order_id
    ORDER BY loaded_at DESC, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
             quantity DESC NULLS LAST, item_price DESC NULLS LAST, item_total DESC NULLS LAST) AS rn
  FROM raw_order_items)
WHERE rn = 1
