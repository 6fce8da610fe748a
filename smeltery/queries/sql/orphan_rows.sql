-- The newest orders and items without a parent.
-- uses: child_rows
SELECT table_name, batch, row_key, parent_key, if(parent_key IS NULL, 'null_parent', 'unknown_parent') AS reason
FROM child_rows
WHERE copies IS NULL
