-- For each batch of silver orders, the sales of the states that its run expects or that have facts.
-- uses: silver_orders, silver_customers, fact_sales
WITH pending AS (SELECT DISTINCT batch FROM silver_orders),
found AS (SELECT DISTINCT state FROM silver_customers WHERE state <> '' AND batch IN (FROM pending)),
awaited AS (FROM found UNION ALL SELECT 'Unknown' WHERE NOT EXISTS (FROM found)),
folders AS (SELECT batch, unnest((SELECT list(state) FROM awaited)) AS state FROM pending)
SELECT batch, state, state IN (FROM awaited) AS expected,
       CASE WHEN count(order_id) > 0 THEN 'written'
            WHEN batch IN (SELECT batch FROM fact_sales) THEN 'no_sales'
            ELSE 'batch_skipped' END AS status,
       count(order_id) AS n_orders, coalesce(sum(order_total), 0)::DECIMAL(38, 2) AS revenue
FROM (FROM folders FULL JOIN fact_sales USING (batch, state))
GROUP BY batch, state
