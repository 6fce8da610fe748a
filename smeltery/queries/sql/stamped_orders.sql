-- The delivered orders with the stamp in their file's name.
SELECT order_id, order_date, customer_id, total_amount, order_status,
       regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp", batch
FROM raw_orders
