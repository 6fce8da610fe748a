-- Sales per state and day, with the sums over the last seven and all earlier days.
-- uses: dated_facts
WITH days AS (
    SELECT state, sales_date, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
           sum(coalesce(order_total, 0)) AS revenue
    FROM dated_facts
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(revenue) FROM days WHERE state = d.state AND sales_date BETWEEN d.sales_date - 6 AND d.sales_date)
           AS revenue_7d,
       (SELECT sum(revenue) FROM days WHERE state = d.state AND sales_date <= d.sales_date) AS revenue_to_date
FROM days AS d
