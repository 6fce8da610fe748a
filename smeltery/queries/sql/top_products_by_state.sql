-- The ten products with the highest revenue in each state.
-- uses: sales_detail
WITH sales AS (
    SELECT coalesce(nullif(customer_state, ''), 'Unknown') AS state, product_id,
           sum(coalesce(total_sales, 0)) AS revenue, sum(coalesce(quantity, 0))::BIGINT AS units,
           count(DISTINCT order_id) AS n_orders
    FROM sales_detail
    GROUP BY ALL
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, revenue, units, n_orders
FROM sales
QUALIFY place <= 10
