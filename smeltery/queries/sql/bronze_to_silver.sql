-- The fate of every delivered row, counted per table and batch.
-- uses: delivered_rows, child_rows
WITH fates AS (
    SELECT table_name, batch,
           CASE WHEN row_key IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY table_name, batch, row_key) > 1 THEN 'duplicate'
                WHEN table_name IN ('raw_orders', 'raw_order_items') AND copies IS NULL THEN 'orphan'
                WHEN quantity < 0 THEN 'quarantined'
                ELSE 'silver' END AS fate
    FROM delivered_rows
    LEFT JOIN child_rows USING (table_name, batch, row_key)
)
SELECT table_name, batch,
       count(*) AS n_bronze,
       count(*) FILTER (fate = 'null_key') AS n_null_key,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate,
       count(*) FILTER (fate = 'orphan') AS n_orphan,
       count(*) FILTER (fate = 'quarantined') AS n_quarantined,
       count(*) FILTER (fate = 'silver') AS n_silver
FROM fates
GROUP BY ALL
