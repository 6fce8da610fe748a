-- The typed records of the stores' files of orders.
-- uses: parsed_records
SELECT try_cast(regexp_extract(record['order_id'], '^-?[0-9]+$') AS BIGINT) AS order_id,
       record['order_date'] AS order_date,
       try_cast(regexp_extract(record['customer_id'], '^-?[0-9]+$') AS BIGINT) AS customer_id,
       try_cast(regexp_extract(record['total_amount'], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS total_amount,
       record['order_status'] AS order_status,
       "timestamp", batch
FROM parsed_records
WHERE table_name = 'raw_orders'
