-- The delivered CSV files as a header and a list of records, with their table's declared columns.
WITH split AS (
    SELECT path,
           [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)]
            FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM raw_csv_files
    WHERE regexp_full_match(path, 'Raw/raw_(customers|orders|order_items|products)/[^/]+/[^/]+\.csv')
)
SELECT path, split_part(path, '/', 2) AS table_name, split_part(path, '/', 3) AS batch,
       regexp_extract(path, '_([0-9]{8}_[0-9]{6})\.csv', 1) AS "timestamp",
       coalesce(lines[1], []) AS header, lines[2:] AS records,
       CASE table_name
           WHEN 'raw_customers' THEN ['customer_id', 'full_name', 'email', 'address', 'city', 'state']
           WHEN 'raw_orders' THEN ['order_id', 'order_date', 'customer_id', 'total_amount', 'order_status']
           WHEN 'raw_order_items' THEN ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']
           WHEN 'raw_products' THEN ['product_id', 'product_name', 'category', 'price']
       END AS declared
FROM split
