-- The newest items of known orders whose quantity is negative.
-- uses: newest_order_items
SELECT *, 'negative_quantity' AS reason
FROM newest_order_items
WHERE order_id IN (SELECT order_id FROM raw_orders) AND quantity < 0
