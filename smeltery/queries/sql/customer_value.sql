-- Each customer's orders, revenue, dates and spend quintile.
-- uses: dated_facts
WITH customers AS (
    SELECT customer_id, count(*) AS n_orders, sum(coalesce(order_total, 0)) AS revenue,
           min(sales_date) AS first_order, max(sales_date) AS last_order
    FROM dated_facts
    GROUP BY ALL
)
SELECT *,
       (max(last_order) OVER () - last_order)::INTEGER AS recency_days,
       (1 + 5 * (row_number() OVER (ORDER BY revenue DESC, customer_id) - 1) // count(*) OVER ())::INTEGER AS quintile
FROM customers
