-- The products by revenue, classed by the revenue of those before them.
-- uses: sales_detail
SELECT product_id, row_number() OVER by_revenue AS place, revenue, sum(revenue) OVER by_revenue AS cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (SELECT product_id, sum(total_sales) AS revenue FROM sales_detail GROUP BY ALL)
WHERE revenue > 0
WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
