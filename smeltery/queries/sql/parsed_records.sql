-- One row per CSV record, with its non-empty cells by header name.
-- uses: parsed_files
SELECT * EXCLUDE (cells), map(header, [nullif(cells[position], '') FOR name, position IN header]) AS record
FROM (SELECT * EXCLUDE (records), unnest(records) AS cells FROM parsed_files)
