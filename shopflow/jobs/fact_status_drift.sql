-- uses: order_items_fact, order_items_fact_incremental, orders_staged, order_items_staged
-- Fact lines whose status or date after an incremental refresh differ from a full rebuild.
WITH old_items AS (
  SELECT order_item_id, order_id, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_item_id, order_id
      ORDER BY loaded_at DESC, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
               quantity DESC NULLS LAST, item_price DESC NULLS LAST, item_total DESC NULLS LAST) AS rn
    FROM raw_order_items WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE rn = 1),
old_orders AS (
  SELECT order_id, order_date, upper(order_status) AS order_status FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY loaded_at DESC, user_id DESC NULLS LAST, order_date DESC NULLS LAST,
               order_status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM raw_orders WHERE loaded_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE rn = 1),
target AS (
  SELECT i.order_id, i.order_item_id, o.order_status, o.order_date
  FROM old_items i LEFT JOIN old_orders o ON i.order_id = o.order_id),
stale AS (
  SELECT t.* FROM target t
  WHERE NOT EXISTS (SELECT 1 FROM order_items_fact_incremental d
                    WHERE d.order_id IS NOT DISTINCT FROM t.order_id AND d.order_item_id IS NOT DISTINCT FROM t.order_item_id)
  UNION ALL
  SELECT order_id, order_item_id, order_status, order_date FROM order_items_fact_incremental)
SELECT s.order_id, s.order_item_id, s.order_status AS stale_status, f.order_status AS fresh_status,
       s.order_date AS stale_order_date, f.order_date AS fresh_order_date
FROM stale s JOIN order_items_fact f
  ON s.order_id IS NOT DISTINCT FROM f.order_id AND s.order_item_id IS NOT DISTINCT FROM f.order_item_id
WHERE s.order_status IS DISTINCT FROM f.order_status OR s.order_date IS DISTINCT FROM f.order_date
