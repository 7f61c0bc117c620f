-- uses: order_items_fact, items_with_product_version
-- Lines with both a total and a list price, compared per month and category.
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, v.product_category, count(*) AS lines,
       count(f.item_total + v.list_price) AS compared_lines,
       sum(f.item_total) FILTER (WHERE v.list_price IS NOT NULL) AS revenue,
       sum(v.list_price * f.quantity) FILTER (WHERE f.item_total IS NOT NULL) AS list_value,
       sum(f.item_total - v.list_price * f.quantity) AS margin,
       CAST(sum(f.item_total - v.list_price * f.quantity) AS DOUBLE)
         / nullif(CAST(sum(v.list_price * f.quantity) FILTER (WHERE f.item_total IS NOT NULL) AS DOUBLE), 0) AS margin_rate
FROM order_items_fact f JOIN items_with_product_version v
  ON f.order_id IS NOT DISTINCT FROM v.order_id AND f.order_item_id IS NOT DISTINCT FROM v.order_item_id
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
