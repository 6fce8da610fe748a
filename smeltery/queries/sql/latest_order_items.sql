-- The order items with one row per key, from the last batch that has it.
-- uses: newest_order_items
SELECT *
FROM newest_order_items
QUALIFY batch = max(batch) OVER (PARTITION BY order_item_id)
