-- Every fact counted once at each of four levels.
-- uses: fact_sales
SELECT level,
       if(level = 'total', NULL, order_date[:6]) AS sales_month,
       if(level IN ('state', 'city'), state, NULL) AS state,
       if(level = 'city', customer_city, NULL) AS city,
       count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       sum(order_count)::BIGINT AS n_items, sum(coalesce(order_total, 0)) AS revenue
FROM (SELECT *, unnest(['total', 'month', 'state', 'city']) AS level FROM fact_sales)
GROUP BY ALL
