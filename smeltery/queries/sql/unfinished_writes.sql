-- The output folders without a _SUCCESS marker.
-- uses: output_objects
SELECT folder, count(*) AS n_objects, count(*) FILTER (contains(path, '/_temporary/')) AS n_temporary,
       max(modified_at) AS last_modified
FROM output_objects
GROUP BY folder
HAVING NOT bool_or(split_part(path, '/', -1) = '_SUCCESS')
