-- The customers with one row per key, from the last batch that has it.
-- uses: silver_customers
SELECT *
FROM silver_customers
QUALIFY batch = max(batch) OVER (PARTITION BY customer_id)
