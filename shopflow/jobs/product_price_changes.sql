-- uses: products_staged
-- Each product version beside the previous version's price.
SELECT product_id, valid_from,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS INTEGER) AS version_no,
       price,
       lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price,
       CAST(price - lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS DECIMAL(11,2)) AS price_change
FROM products_staged
