-- uses: order_items_fact, users_dim
-- Line items of the orders of the five highest distinct spends per tier (NULL spend ranks first).
WITH pairs AS (SELECT DISTINCT user_id, order_id FROM order_items_fact),
ranked AS (
  SELECT p.user_id, p.order_id, d.tier, d.total_amount,
         CAST(dense_rank() OVER (PARTITION BY d.tier ORDER BY d.total_amount DESC NULLS FIRST) AS INTEGER) AS ranked
  FROM pairs p LEFT JOIN users_dim d ON p.user_id = d.user_id)
SELECT r.user_id, r.order_id, r.tier, r.total_amount, r.ranked, f.product_id
FROM ranked r JOIN order_items_fact f ON r.order_id = f.order_id
WHERE r.ranked <= 5
