-- The cells of declared columns that do not fit their type.
-- uses: parsed_cells
SELECT path, column_name, raw_value, table_name, batch, count(*) AS n_cells
FROM parsed_cells
WHERE column_name IN declared AND CASE
    WHEN suffix(column_name, '_id') THEN try_cast(regexp_extract(raw_value, '^-?[0-9]+$') AS BIGINT) IS NULL
    WHEN column_name = 'quantity' THEN try_cast(regexp_extract(raw_value, '^-?[0-9]+$') AS INTEGER) IS NULL
    WHEN column_name IN ('total_amount', 'unit_price', 'price')
        THEN try_cast(regexp_extract(raw_value, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) IS NULL
    WHEN column_name = 'order_date'
        THEN try_cast(regexp_extract(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) IS NULL
END
GROUP BY ALL
