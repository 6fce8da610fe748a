-- One fact per order from the latest row of everything.
-- uses: latest_orders, latest_order_items, latest_products, latest_customers
SELECT order_id, customer_id, full_name AS customer_name, city AS customer_city, c.state AS customer_state,
       strftime(try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE), '%Y%m%d') AS order_date,
       order_status, sum(quantity * unit_price::DECIMAL(28, 2)) AS order_total, count(*) AS order_count,
       coalesce(nullif(c.state, ''), 'Unknown') AS state, o.batch
FROM latest_orders AS o
JOIN latest_customers AS c USING (customer_id)
JOIN latest_order_items USING (order_id)
JOIN latest_products USING (product_id)
WHERE order_status <> 'CANCELLED' AND coalesce(quantity, 0) >= 0
GROUP BY ALL
