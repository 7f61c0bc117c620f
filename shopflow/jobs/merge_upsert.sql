-- uses: orders_staged
-- Upserting the delta into the earlier table gives the full build.
SELECT * FROM orders_staged
