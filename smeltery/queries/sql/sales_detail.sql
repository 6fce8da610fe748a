-- Every silver item with an active order and a product in its batch.
-- uses: silver_orders, silver_order_items, silver_products, silver_customers
SELECT batch, order_item_id, order_id, customer_id,
       full_name AS customer_name, city AS customer_city, state AS customer_state,
       strftime(try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE), '%Y%m%d') AS order_date,
       order_status, product_id, product_name, category, quantity, unit_price,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS total_sales
FROM silver_orders
JOIN silver_order_items USING (batch, order_id)
JOIN silver_products USING (batch, product_id)
LEFT JOIN silver_customers USING (batch, customer_id)
WHERE order_status <> 'CANCELLED'
