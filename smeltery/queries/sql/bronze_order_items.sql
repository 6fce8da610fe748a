-- The typed records of the stores' files of order items.
-- uses: parsed_records
SELECT try_cast(regexp_extract(record['order_item_id'], '^-?[0-9]+$') AS BIGINT) AS order_item_id,
       try_cast(regexp_extract(record['order_id'], '^-?[0-9]+$') AS BIGINT) AS order_id,
       try_cast(regexp_extract(record['product_id'], '^-?[0-9]+$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(record['quantity'], '^-?[0-9]+$') AS INTEGER) AS quantity,
       try_cast(regexp_extract(record['unit_price'], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS unit_price,
       "timestamp", batch
FROM parsed_records
WHERE table_name = 'raw_order_items'
