-- The items of batches without a bronze folder.
-- uses: stamped_order_items, batch_objects
SELECT *
FROM stamped_order_items
WHERE batch NOT IN (SELECT batch FROM batch_objects WHERE layer = 'Bronze' AND table_name = 'raw_order_items')
