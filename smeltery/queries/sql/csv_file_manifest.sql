-- Every file with its status and its records by width.
-- uses: parsed_files
SELECT path,
       CASE WHEN header IS NULL THEN 'ignored'
            WHEN len(header) = 0 THEN 'empty'
            WHEN len(records) = 0 THEN 'header_only'
            ELSE 'loaded' END AS status,
       strlen(content) AS n_bytes,
       len(records) AS n_records,
       len([cells FOR cells IN records IF len(cells) < len(header)]) AS n_short,
       len([cells FOR cells IN records IF len(cells) > len(header)]) AS n_long
FROM raw_csv_files
LEFT JOIN parsed_files USING (path)
