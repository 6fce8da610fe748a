-- The undeclared cells of the CSV records that end in silver or the quarantine.
-- uses: parsed_records
WITH typed AS (
    SELECT *,
           map(declared, [try_cast(regexp_extract(record[name], '^-?[0-9]+$') AS BIGINT)
                          FOR name IN declared]) AS whole,
           map(declared, [try_cast(regexp_extract(record[name], '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(18, 2))
                          FOR name IN declared]) AS amount,
           map(declared, [record[name] FOR name IN declared]) AS text,
           list_sort([[name, record[name]] FOR name IN header
                      IF name <> 'timestamp' AND name NOT IN declared AND record[name] IS NOT NULL]) AS extra
    FROM parsed_records
),
bronze AS (SELECT *, whole[declared[1]] AS row_key, try_cast(whole['quantity'] AS INTEGER) AS quantity FROM typed),
newest AS (
    SELECT * FROM bronze
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, batch, row_key
        ORDER BY "timestamp" DESC, text['full_name'], text['email'], text['address'], text['city'], text['state'],
                 text['order_date'], whole['customer_id'], amount['total_amount'], text['order_status'],
                 whole['order_id'], whole['product_id'], quantity, amount['unit_price'],
                 text['product_name'], text['category'], amount['price'], list_append(extra, NULL)
    ) = 1
)
SELECT table_name, batch, row_key, cell[1] AS column_name, cell[2] AS raw_value,
       if(quantity < 0, 'quarantine', 'silver') AS destination
FROM (SELECT *, unnest(if(extra = [], [NULL], extra)) AS cell FROM newest) AS n
WHERE table_name IN ('raw_customers', 'raw_products') OR EXISTS (
    FROM bronze AS p
    WHERE p.table_name = if(n.table_name = 'raw_orders', 'raw_customers', 'raw_orders')
      AND p.row_key = n.whole[if(n.table_name = 'raw_orders', 'customer_id', 'order_id')]
)
