-- The newest items whose order is known from any batch and whose quantity is not negative.
-- uses: newest_order_items
SELECT *
FROM newest_order_items
WHERE order_id IN (SELECT order_id FROM raw_orders) AND (quantity IS NULL OR quantity >= 0)
