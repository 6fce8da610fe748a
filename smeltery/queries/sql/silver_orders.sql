-- The newest orders whose customer is known from any batch.
-- uses: newest_orders
SELECT * FROM newest_orders WHERE customer_id IN (SELECT customer_id FROM raw_customers)
