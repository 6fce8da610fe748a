-- Every delivered row of the four tables, with its key, its stamp and its other values as one text.
SELECT *, regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp"
FROM (
    SELECT 'raw_customers' AS table_name, batch, file_name, customer_id AS row_key,
           json_array(full_name, email, address, city, state)::VARCHAR AS version
    FROM raw_customers
    UNION ALL
    SELECT 'raw_orders' AS table_name, batch, file_name, order_id AS row_key,
           json_array(order_date, customer_id, total_amount::VARCHAR, order_status)::VARCHAR AS version
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items' AS table_name, batch, file_name, order_item_id AS row_key,
           json_array(order_id, product_id, quantity, unit_price::VARCHAR)::VARCHAR AS version
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_products' AS table_name, batch, file_name, product_id AS row_key,
           json_array(product_name, category, price::VARCHAR)::VARCHAR AS version
    FROM raw_products
)
