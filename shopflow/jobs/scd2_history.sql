-- uses: products_staged
-- Merging the history delta into the earlier history gives the full build.
SELECT * FROM products_staged
