-- Item rows and their value per UTC load hour.
SELECT date_trunc('hour', timezone('UTC', loaded_at)) AS hour_start, count(*) AS rows,
       CAST(sum(CASE WHEN item_price IS NOT NULL AND quantity IS NOT NULL THEN item_price * quantity END) AS DECIMAL(38,2))
         AS line_value
FROM raw_order_items GROUP BY 1
