-- uses: order_items_fact, products_staged
-- Each fact line with the product version in force at its load time.
SELECT f.order_id, f.order_item_id, f.product_id, f.item_price, p.valid_from AS version_from,
       p.price AS list_price, p.product_category, CAST(f.item_price - p.price AS DECIMAL(11,2)) AS price_gap
FROM order_items_fact f
LEFT JOIN products_staged p
  ON f.product_id = p.product_id AND p.valid_from <= f.loaded_at AND (p.valid_to IS NULL OR f.loaded_at < p.valid_to)
