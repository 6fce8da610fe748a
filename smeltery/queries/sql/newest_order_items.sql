-- The order items with one row per batch and key: the newest file, then the smallest values.
-- uses: stamped_order_items
SELECT *
FROM stamped_order_items
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch, order_item_id
    ORDER BY "timestamp" DESC,
             order_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST
) = 1
