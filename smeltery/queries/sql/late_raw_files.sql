-- The delivered files that are newer than everything in their bronze folder.
-- uses: batch_objects, discover_batches
SELECT path, table_name, batch, last_modified AS loaded_at,
       (epoch_us(modified_at) - epoch_us(last_modified)) // 1000000 AS seconds_late
FROM batch_objects
JOIN discover_batches AS loaded USING (table_name, batch)
WHERE regexp_full_match(path, 'Raw/[^/]+/[^/]+/[^/]+\.csv') AND loaded.layer = 'Bronze' AND modified_at > last_modified
