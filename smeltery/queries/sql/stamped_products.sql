-- The delivered products with the stamp in their file's name.
SELECT product_id, product_name, category, price,
       regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp", batch
FROM raw_products
