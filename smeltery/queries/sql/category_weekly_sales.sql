-- Sales per week and category, against the week before and the whole week.
-- uses: sales_detail
WITH weeks AS (
    SELECT date_trunc('week', strptime(order_date, '%Y%m%d'))::DATE AS week_start,
           coalesce(nullif(category, ''), 'Unknown') AS category,
           sum(coalesce(quantity, 0))::BIGINT AS units, sum(coalesce(total_sales, 0)) AS revenue
    FROM sales_detail
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT revenue FROM weeks WHERE category = w.category AND week_start = w.week_start - 7) AS previous_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY week_start), 0)::DOUBLE AS share
FROM weeks AS w
