-- The output folders with over twice the visible files that 128 MiB per file would take.
-- uses: output_objects
SELECT folder, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS n_files_needed
FROM (SELECT *, substr(path, length(folder)) AS inner_path FROM output_objects)
WHERE NOT (ends_with(inner_path, '/') OR contains(inner_path, '/_') OR contains(inner_path, '/.'))
GROUP BY folder
HAVING n_files > 2 * n_files_needed
