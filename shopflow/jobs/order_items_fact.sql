-- uses: orders_staged, order_items_staged
-- Each staged item with its order's date and status and the exact line total.
SELECT o.order_date, o.order_status, i.order_item_id, i.order_id, i.product_id, i.user_id, i.quantity,
       i.item_price, i.loaded_at, CAST(i.item_price * i.quantity AS DECIMAL(31,2)) AS item_total
FROM order_items_staged i LEFT JOIN orders_staged o ON i.order_id = o.order_id
