-- The latest customers' normalized city and label, among which near matches are sought.
-- uses: latest_customers
WITH normalized(customer_id, full_name, address, city) AS (
    SELECT customer_id,
           translate(nullif(regexp_replace(trim(COLUMNS('full_name|address|city'), ' '), ' +', ' ', 'g'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM latest_customers
)
SELECT customer_id, city, full_name || '|' || address AS label
FROM normalized
WHERE city IS NOT NULL AND label IS NOT NULL
