-- uses: products_staged
-- Every product version with its MD5 surrogate key over id and UTC start time.
SELECT md5(product_id || strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S.%f')) AS product_hash_id,
       product_id, product_name, product_category, product_brand, price, rating, valid_from, valid_to
FROM products_staged
