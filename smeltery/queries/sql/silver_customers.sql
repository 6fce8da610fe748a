-- The customers with one row per batch and key: the newest file, then the smallest values.
-- uses: stamped_customers
SELECT *
FROM stamped_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch, customer_id
    ORDER BY "timestamp" DESC,
             full_name NULLS LAST, email NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST
) = 1
