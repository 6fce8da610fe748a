-- The rows of every layer with all files (side 0) and without the recalled ones (side 1), counted and compared.
-- uses: stamped_customers, stamped_orders, stamped_order_items, stamped_products
WITH bronze AS (
    SELECT *, unnest(if("timestamp"[:8] IN ('20240223', '20240224', '20240225'), [0], [0, 1])) AS side
    FROM (
        SELECT 'raw_customers' AS table_name, customer_id AS row_key, * FROM stamped_customers
        UNION ALL BY NAME SELECT 'raw_orders' AS table_name, order_id AS row_key, * FROM stamped_orders
        UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, order_item_id AS row_key, * FROM stamped_order_items
        UNION ALL BY NAME SELECT 'raw_products' AS table_name, product_id AS row_key, * FROM stamped_products
    )
),
newest AS (
    SELECT * FROM bronze
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, table_name, batch, row_key
        ORDER BY "timestamp" DESC, full_name, email, address, city, state, order_date, customer_id, total_amount,
                 order_status, order_id, product_id, quantity, unit_price, product_name, category, price
    ) = 1
),
accepted AS (
    SELECT * FROM newest AS n
    WHERE table_name IN ('raw_customers', 'raw_products') OR EXISTS (
        FROM bronze AS p
        WHERE p.side = n.side
          AND p.table_name = if(n.table_name = 'raw_orders', 'raw_customers', 'raw_orders')
          AND p.row_key = if(n.table_name = 'raw_orders', n.customer_id, n.order_id)
    )
),
facts AS (
    SELECT o.side, o.batch, o.order_id, o.customer_id, c.full_name, c.city, c.state, o.order_status,
           try_cast(regexp_extract(o.order_date, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
           sum(i.quantity * i.unit_price::DECIMAL(28, 2)) AS order_total, count(*) AS order_count
    FROM accepted AS o
    JOIN accepted AS i ON (i.table_name, i.side, i.batch, i.order_id) = ('raw_order_items', o.side, o.batch, o.row_key)
    JOIN accepted AS p ON (p.table_name, p.side, p.batch, p.row_key) = ('raw_products', o.side, o.batch, i.product_id)
    LEFT JOIN accepted AS c
        ON (c.table_name, c.side, c.batch, c.row_key) = ('raw_customers', o.side, o.batch, o.customer_id)
    WHERE o.table_name = 'raw_orders' AND o.order_status <> 'CANCELLED' AND coalesce(i.quantity, 0) >= 0
    GROUP BY ALL
),
copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 0) AS n_before, count(*) FILTER (side = 1) AS n_after
    FROM (
        SELECT 'Bronze' AS layer, * FROM bronze
        UNION ALL BY NAME SELECT if(quantity < 0, 'Quarantine', 'Silver') AS layer, * FROM accepted
        UNION ALL BY NAME SELECT 'Gold' AS layer, 'fact_sales' AS table_name, * FROM facts
    )
    GROUP BY ALL
)
SELECT layer, table_name, batch, sum(n_before)::BIGINT AS n_before, sum(n_after)::BIGINT AS n_after,
       sum(greatest(n_before - n_after, 0))::BIGINT AS n_removed,
       sum(greatest(n_after - n_before, 0))::BIGINT AS n_added
FROM copies
GROUP BY ALL
