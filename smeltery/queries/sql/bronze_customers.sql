-- The typed records of the stores' files of customers.
-- uses: parsed_records
SELECT try_cast(regexp_extract(record['customer_id'], '^-?[0-9]+$') AS BIGINT) AS customer_id,
       record['full_name'] AS full_name,
       record['email'] AS email,
       record['address'] AS address,
       record['city'] AS city,
       record['state'] AS state,
       "timestamp", batch
FROM parsed_records
WHERE table_name = 'raw_customers'
