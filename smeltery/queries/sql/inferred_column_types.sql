-- The first type that fits all cells of a column in a batch.
-- uses: parsed_files, parsed_cells
WITH tests AS (
    SELECT table_name, batch, column_name, raw_value,
           regexp_full_match(raw_value, '-?[0-9]+') AS is_whole,
           try_cast(regexp_extract(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) IS NOT NULL AS has_date
    FROM (SELECT DISTINCT table_name, batch, unnest(header) AS column_name FROM parsed_files)
    LEFT JOIN parsed_cells USING (table_name, batch, column_name)
)
SELECT table_name, batch, column_name,
       CASE WHEN count(raw_value) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(raw_value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(raw_value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_whole AND length(ltrim(raw_value, '-')) <= 38) THEN 'decimal'
            WHEN bool_and(regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(raw_value) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(has_date AND length(raw_value) = 10) THEN 'date'
            WHEN bool_and(has_date AND regexp_full_match(raw_value[11:], '([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'))
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(raw_value) AS n_values
FROM tests
GROUP BY ALL
