-- Each batch's facts, and those among them whose order ends up cancelled.
-- uses: fact_sales, latest_orders
SELECT *, revenue - cancelled_revenue AS net_revenue
FROM (
    SELECT fact.batch, count(*) AS n_facts, count(cancelled.order_id) AS n_cancelled,
           coalesce(sum(order_total), 0) AS revenue,
           coalesce(sum(order_total) FILTER (cancelled.order_id IS NOT NULL), 0) AS cancelled_revenue
    FROM fact_sales AS fact
    LEFT JOIN latest_orders AS cancelled ON cancelled.order_id = fact.order_id AND cancelled.order_status = 'CANCELLED'
    GROUP BY ALL
)
