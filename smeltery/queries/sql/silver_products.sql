-- The products with one row per batch and key: the newest file, then the smallest values.
-- uses: stamped_products
SELECT *
FROM stamped_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch, product_id
    ORDER BY "timestamp" DESC,
             product_name NULLS LAST, category NULLS LAST, price NULLS LAST
) = 1
