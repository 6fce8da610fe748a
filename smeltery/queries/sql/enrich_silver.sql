-- The silver items with the product, order and customer values that were in force.
-- uses: silver_orders, silver_order_items, silver_products, silver_customers
SELECT i.*,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS line_total,
       p.batch AS price_batch, price AS list_price, product_name,
       translate(nullif(trim(category, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS category_code,
       (price::DECIMAL(19, 2) - unit_price)::DECIMAL(19, 2) AS markdown,
       o.customer_id,
       translate(nullif(trim(state, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS customer_state,
       try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS order_day,
       date_trunc('week', order_day)::DATE AS order_week,
       if(o.order_id IS NULL, NULL, coalesce(order_status <> 'CANCELLED', false)) AS is_sale
FROM silver_order_items AS i
ASOF LEFT JOIN silver_products AS p ON p.product_id = i.product_id AND p.batch <= i.batch
ASOF LEFT JOIN silver_orders AS o ON o.order_id = i.order_id AND o.batch <= i.batch
ASOF LEFT JOIN silver_customers AS c ON c.customer_id = o.customer_id AND c.batch <= o.batch
