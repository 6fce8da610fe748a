-- Rows and keys per table, batch and file stamp.
-- uses: delivered_rows
SELECT table_name, batch, "timestamp",
       count(*) AS n_rows, count(*) - count(row_key) AS n_null_keys, count(DISTINCT row_key) AS n_keys
FROM delivered_rows
GROUP BY ALL
