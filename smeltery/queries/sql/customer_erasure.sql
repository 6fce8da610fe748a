-- Bronze and silver customers and the facts, without the details of those who are in none of the last 28 batches.
-- uses: silver_customers, fact_sales
WITH named AS (SELECT customer_id, batch FROM raw_customers UNION SELECT customer_id, batch FROM raw_orders),
active AS (
    SELECT customer_id FROM named
    WHERE customer_id IS NOT NULL AND batch IN (SELECT DISTINCT batch FROM named ORDER BY batch DESC LIMIT 28)
),
stored AS (
    SELECT 'Bronze' AS layer, batch, customer_id, full_name, email, address, city, state,
           NULL::BIGINT AS order_id, NULL::DECIMAL(38, 2) AS order_total
    FROM raw_customers
    UNION ALL
    SELECT 'Silver', batch, customer_id, full_name, email, address, city, state, NULL, NULL FROM silver_customers
    UNION ALL
    SELECT 'Gold', batch, customer_id, customer_name, NULL, NULL, customer_city, customer_state, order_id, order_total
    FROM fact_sales
)
SELECT * FROM stored WHERE customer_id IS NULL OR customer_id IN (FROM active)
UNION ALL
SELECT * REPLACE (NULL AS full_name, NULL AS email, NULL AS address, NULL AS city)
FROM stored WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM active)
