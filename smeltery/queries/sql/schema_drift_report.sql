-- The names that are in a file's header or declared for its table, but not both.
-- uses: parsed_files
WITH files AS (SELECT *, count(*) OVER (PARTITION BY table_name, batch) AS n_batch_files FROM parsed_files)
SELECT table_name, batch, column_name, if(column_name IN header, 'extra', 'missing') AS status,
       count(*) AS n_files, n_batch_files
FROM (SELECT *, unnest(list_distinct(header || declared)) AS column_name FROM files)
WHERE (column_name IN header) <> (column_name IN declared) AND column_name <> 'timestamp'
GROUP BY ALL
