-- The sold lines summed per batch and order.
-- uses: sales_detail
SELECT order_id, customer_id, customer_name, customer_city, customer_state, order_date, order_status,
       sum(total_sales) AS order_total, count(*) AS order_count,
       coalesce(nullif(customer_state, ''), 'Unknown') AS state, batch
FROM sales_detail
GROUP BY ALL
