-- The cells under header names that are not declared.
-- uses: parsed_cells
SELECT * EXCLUDE (declared) FROM parsed_cells WHERE column_name NOT IN declared AND column_name <> 'timestamp'
