-- The delivered order items with the stamp in their file's name.
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp", batch
FROM raw_order_items
