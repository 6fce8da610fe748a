-- The orders with one row per key, from the last batch that has it.
-- uses: newest_orders
SELECT *
FROM newest_orders
QUALIFY batch = max(batch) OVER (PARTITION BY order_id)
