-- The sales facts of the stores' CSV files.
-- uses: bronze_customers, bronze_orders, bronze_order_items, bronze_products
WITH customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, customer_id
        ORDER BY "timestamp" DESC,
                 full_name NULLS LAST, email NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST
    ) = 1
),
orders AS (
    SELECT * FROM bronze_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, order_id
        ORDER BY "timestamp" DESC,
                 order_date NULLS LAST, customer_id NULLS LAST, total_amount NULLS LAST, order_status NULLS LAST
    ) = 1
),
order_items AS (
    SELECT * FROM bronze_order_items
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, order_item_id
        ORDER BY "timestamp" DESC,
                 order_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST
    ) = 1
),
products AS (
    SELECT * FROM bronze_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, product_id
        ORDER BY "timestamp" DESC,
                 product_name NULLS LAST, category NULLS LAST, price NULLS LAST
    ) = 1
)
SELECT order_id, customer_id, full_name AS customer_name, city AS customer_city, c.state AS customer_state,
       strftime(try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE), '%Y%m%d') AS order_date,
       order_status, sum(quantity * unit_price::DECIMAL(28, 2)) AS order_total, count(*) AS order_count,
       coalesce(nullif(c.state, ''), 'Unknown') AS state, batch
FROM orders
JOIN order_items USING (batch, order_id)
JOIN products USING (batch, product_id)
LEFT JOIN customers AS c USING (batch, customer_id)
WHERE order_status <> 'CANCELLED'
  AND coalesce(quantity, 0) >= 0
  AND customer_id IN (SELECT customer_id FROM bronze_customers)
GROUP BY ALL
