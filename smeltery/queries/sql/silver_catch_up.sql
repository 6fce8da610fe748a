-- Each order's latest row among the batches in bronze but not in silver, if bronze knows its customer.
-- uses: newest_orders, pending_batches, batch_objects
WITH backlog AS (
    SELECT *
    FROM newest_orders
    WHERE batch IN (SELECT batch FROM pending_batches WHERE layer = 'Silver' AND table_name = 'raw_orders')
    QUALIFY batch = max(batch) OVER (PARTITION BY order_id)
)
SELECT *
FROM backlog
WHERE customer_id IN (
    SELECT customer_id
    FROM raw_customers
    WHERE batch IN (SELECT batch FROM batch_objects WHERE layer = 'Bronze' AND table_name = 'raw_customers')
)
