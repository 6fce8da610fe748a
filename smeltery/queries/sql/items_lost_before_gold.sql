-- The silver items by the first obstacle on their way to gold.
-- uses: silver_order_items, silver_orders
SELECT i.batch,
       CASE WHEN NOT EXISTS (FROM raw_orders WHERE batch = i.batch AND order_id = i.order_id)
                THEN 'order_in_other_batch'
            WHEN o.order_id IS NULL THEN 'order_rejected'
            WHEN order_status IS NULL THEN 'null_status'
            WHEN order_status = 'CANCELLED' THEN 'cancelled'
            WHEN NOT EXISTS (FROM raw_products WHERE batch = i.batch AND product_id = i.product_id) THEN 'no_product'
            ELSE 'in_gold' END AS outcome,
       count(*) AS n_items, sum(coalesce(quantity * unit_price::DECIMAL(28, 2), 0)) AS amount
FROM silver_order_items AS i
LEFT JOIN silver_orders AS o ON o.batch = i.batch AND o.order_id = i.order_id
GROUP BY 1, 2
