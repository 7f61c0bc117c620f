-- uses: orders_staged, order_items_fact
-- Header total beside the sum of line totals.
WITH l AS (SELECT order_id, CAST(sum(item_total) AS DECIMAL(38,2)) AS items_total FROM order_items_fact
           WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.total_amount AS header_total, l.items_total,
       CAST(o.total_amount - l.items_total AS DECIMAL(38,2)) AS difference,
       coalesce(o.total_amount - l.items_total = 0, false) AS matches
FROM orders_staged o JOIN l ON o.order_id = l.order_id
WHERE o.order_id IS NOT NULL
