-- The latest orders per state and week, and the cancelled ones among them.
-- uses: latest_orders, latest_customers
SELECT coalesce(nullif(state, ''), 'Unknown') AS state,
       date_trunc('week', try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE))::DATE
           AS week_start,
       count(*) AS n_orders,
       count(*) FILTER (order_status = 'CANCELLED') AS n_cancelled,
       coalesce(sum(total_amount) FILTER (order_status = 'CANCELLED'), 0) AS cancelled_amount,
       n_cancelled / n_orders AS rate
FROM latest_orders
LEFT JOIN latest_customers USING (customer_id)
GROUP BY 1, 2
