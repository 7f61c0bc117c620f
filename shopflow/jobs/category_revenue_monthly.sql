-- uses: order_items_fact, products_staged
-- Revenue, units and lines per month and current category.
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_category,
       CAST(sum(f.item_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(*) AS lines
FROM order_items_fact f
LEFT JOIN (SELECT product_id, product_category FROM products_staged WHERE is_current) p ON f.product_id = p.product_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
