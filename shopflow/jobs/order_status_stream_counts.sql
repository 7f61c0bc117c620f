-- uses: orders_staged
-- Orders per current status.
SELECT order_status, count(*) AS orders FROM orders_staged GROUP BY 1
