-- The size and last change of every batch folder.
-- uses: batch_objects
SELECT layer, table_name, batch,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM batch_objects
GROUP BY ALL
