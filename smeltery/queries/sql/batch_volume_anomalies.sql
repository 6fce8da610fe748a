-- Each table's rows per batch against the median of the seven batches before.
-- uses: delivered_rows
WITH slots AS (
    SELECT DISTINCT unnest(['raw_customers', 'raw_orders', 'raw_order_items', 'raw_products']) AS table_name, batch
    FROM delivered_rows
),
volumes AS (
    SELECT table_name, batch, count(file_name) AS n_rows
    FROM slots
    LEFT JOIN delivered_rows USING (table_name, batch)
    GROUP BY ALL
)
SELECT *,
       if(count(*) OVER earlier = 7, median(n_rows) OVER earlier, NULL)::BIGINT AS baseline,
       CASE WHEN n_rows = 0 THEN 'missing'
            WHEN baseline IS NULL THEN 'no_baseline'
            WHEN n_rows < baseline / 2 THEN 'low'
            WHEN n_rows > baseline * 2 THEN 'high'
            ELSE 'ok' END AS verdict
FROM volumes
WINDOW earlier AS (PARTITION BY table_name ORDER BY batch ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
