-- The orders with one row per batch and key: the newest file, then the smallest values.
-- uses: stamped_orders
SELECT *
FROM stamped_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch, order_id
    ORDER BY "timestamp" DESC,
             order_date NULLS LAST, customer_id NULLS LAST, total_amount NULLS LAST, order_status NULLS LAST
) = 1
