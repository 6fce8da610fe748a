-- The facts that differ between gold without the late rows (old) and with them (new).
-- uses: fact_sales, stamped_customers, stamped_orders, stamped_order_items, stamped_products
WITH customers AS (
    SELECT * FROM stamped_customers
    WHERE customer_id IS NOT NULL AND "timestamp"[:8] <= replace(batch, '-', '')
    QUALIFY row_number() OVER (
        PARTITION BY batch, customer_id
        ORDER BY "timestamp" DESC,
                 full_name NULLS LAST, email NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST
    ) = 1
),
orders AS (
    SELECT * FROM stamped_orders
    WHERE order_id IS NOT NULL AND "timestamp"[:8] <= replace(batch, '-', '')
    QUALIFY row_number() OVER (
        PARTITION BY batch, order_id
        ORDER BY "timestamp" DESC,
                 order_date NULLS LAST, customer_id NULLS LAST, total_amount NULLS LAST, order_status NULLS LAST
    ) = 1
),
order_items AS (
    SELECT * FROM stamped_order_items
    WHERE order_item_id IS NOT NULL AND "timestamp"[:8] <= replace(batch, '-', '')
    QUALIFY row_number() OVER (
        PARTITION BY batch, order_item_id
        ORDER BY "timestamp" DESC,
                 order_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST
    ) = 1
),
products AS (
    SELECT * FROM stamped_products
    WHERE product_id IS NOT NULL AND "timestamp"[:8] <= replace(batch, '-', '')
    QUALIFY row_number() OVER (
        PARTITION BY batch, product_id
        ORDER BY "timestamp" DESC,
                 product_name NULLS LAST, category NULLS LAST, price NULLS LAST
    ) = 1
),
old_facts AS (
    SELECT order_id, customer_id, full_name AS customer_name, city AS customer_city, c.state AS customer_state,
           strftime(try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d') AS DATE), '%Y%m%d') AS order_date,
           order_status, sum(quantity * unit_price::DECIMAL(28, 2)) AS order_total, count(*) AS order_count,
           coalesce(nullif(c.state, ''), 'Unknown') AS state, batch
    FROM orders
    JOIN order_items USING (batch, order_id)
    JOIN products USING (batch, product_id)
    LEFT JOIN customers AS c USING (batch, customer_id)
    WHERE order_status <> 'CANCELLED'
      AND coalesce(quantity, 0) >= 0
      AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY ALL
)
SELECT batch, order_id,
       CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.state AS old_state, n.state AS new_state, o.order_total AS old_total, n.order_total AS new_total
FROM (FROM old_facts EXCEPT FROM fact_sales) AS o
FULL JOIN (FROM fact_sales EXCEPT FROM old_facts) AS n USING (batch, order_id)
