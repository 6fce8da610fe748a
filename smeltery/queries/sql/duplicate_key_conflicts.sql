-- The keys with several rows in one batch.
-- uses: delivered_rows
SELECT table_name, batch, row_key,
       count(*) AS n_rows, count(DISTINCT file_name) AS n_files, count(DISTINCT version) AS n_versions,
       count(DISTINCT version) FILTER ("timestamp" = newest) > 1 AS tied
FROM (SELECT *, max("timestamp") OVER (PARTITION BY table_name, batch, row_key) AS newest FROM delivered_rows)
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
