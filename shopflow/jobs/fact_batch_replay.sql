-- uses: order_items_staged
-- Items with the order row in force at the item's newest load.
WITH ov AS (
  SELECT order_id, loaded_at, order_date, upper(order_status) AS order_status FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, loaded_at
      ORDER BY user_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
               total_amount DESC NULLS LAST) AS rn
    FROM raw_orders)
  WHERE rn = 1),
m AS (
  SELECT i.order_item_id, i.order_id, i.loaded_at, max(ov.loaded_at) AS order_loaded_at
  FROM order_items_staged i JOIN ov ON i.order_id = ov.order_id AND ov.loaded_at <= i.loaded_at
  GROUP BY 1, 2, 3)
SELECT ov.order_date, ov.order_status, i.order_item_id, i.order_id, i.product_id, i.user_id, i.quantity,
       i.item_price, i.loaded_at, CAST(i.item_price * i.quantity AS DECIMAL(31,2)) AS item_total
FROM order_items_staged i
LEFT JOIN m ON i.order_item_id IS NOT DISTINCT FROM m.order_item_id AND i.order_id = m.order_id
LEFT JOIN ov ON m.order_id = ov.order_id AND m.order_loaded_at = ov.loaded_at
