-- The delivered customers with the stamp in their file's name.
SELECT customer_id, full_name, email, address, city, state,
       regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp", batch
FROM raw_customers
