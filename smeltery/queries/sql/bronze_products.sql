-- The typed records of the stores' files of products.
-- uses: parsed_records
SELECT try_cast(regexp_extract(record['product_id'], '^-?[0-9]+$') AS BIGINT) AS product_id,
       record['product_name'] AS product_name,
       record['category'] AS category,
       try_cast(regexp_extract(record['price'], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS price,
       "timestamp", batch
FROM parsed_records
WHERE table_name = 'raw_products'
