-- The products with one row per key, from the last batch that has it.
-- uses: silver_products
SELECT *
FROM silver_products
QUALIFY batch = max(batch) OVER (PARTITION BY product_id)
