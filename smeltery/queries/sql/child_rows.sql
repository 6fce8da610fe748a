-- The newest orders and items, each with the number of its parent rows and the first batch that has one.
-- uses: newest_orders, newest_order_items
SELECT 'raw_orders' AS table_name, batch, order_id AS row_key, customer_id AS parent_key, NULL AS quantity,
       copies, parent_batch
FROM newest_orders
LEFT JOIN (SELECT customer_id, count(*) AS copies, min(batch) AS parent_batch FROM raw_customers GROUP BY ALL)
    USING (customer_id)
UNION ALL
SELECT 'raw_order_items', batch, order_item_id, order_id, quantity, copies, parent_batch
FROM newest_order_items
LEFT JOIN (SELECT order_id, count(*) AS copies, min(batch) AS parent_batch FROM raw_orders GROUP BY ALL)
    USING (order_id)
