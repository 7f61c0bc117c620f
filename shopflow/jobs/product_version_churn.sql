-- uses: products_staged
-- Versions, price changes and unchanged resends per product and month of the version.
WITH v AS (
  SELECT product_id, CAST(date_trunc('month', timezone('UTC', valid_from)) AS DATE) AS month,
         lag(1) OVER w IS NOT NULL AS has_prev,
         price IS DISTINCT FROM lag(price) OVER w AS price_changed,
         product_name IS NOT DISTINCT FROM lag(product_name) OVER w
           AND product_category IS NOT DISTINCT FROM lag(product_category) OVER w
           AND product_brand IS NOT DISTINCT FROM lag(product_brand) OVER w
           AND price IS NOT DISTINCT FROM lag(price) OVER w
           AND rating IS NOT DISTINCT FROM lag(rating) OVER w AS same
  FROM products_staged
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT month, product_id, count(*) AS versions,
       count(*) FILTER (WHERE has_prev AND price_changed) AS price_changes,
       count(*) FILTER (WHERE has_prev AND same) AS unchanged_resends
FROM v GROUP BY 1, 2
