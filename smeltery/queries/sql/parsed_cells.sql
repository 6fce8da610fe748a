-- One row per non-empty CSV cell under a header name.
-- uses: parsed_records
SELECT table_name, batch, path, declared, record[declared[1]] AS record_key,
       column_name, record[column_name] AS raw_value
FROM (SELECT *, unnest(header) AS column_name FROM parsed_records)
WHERE record[column_name] IS NOT NULL
