-- The sold lines that go to the state Unknown, by cause.
-- uses: sales_detail
SELECT batch,
       CASE WHEN NOT EXISTS (FROM raw_customers WHERE batch = line.batch AND customer_id = line.customer_id)
                THEN 'no_customer'
            WHEN customer_state IS NULL THEN 'null_state'
            WHEN customer_state = '' THEN 'empty_state'
            ELSE 'named_unknown' END AS cause,
       count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, sum(coalesce(total_sales, 0)) AS revenue
FROM sales_detail AS line
WHERE coalesce(customer_state, '') IN ('', 'Unknown')
GROUP BY 1, 2
