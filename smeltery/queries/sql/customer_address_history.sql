-- A version for each row whose address differs from the batch before.
-- uses: silver_customers
WITH moves AS (
    SELECT *
    FROM silver_customers
    QUALIFY lag([address, city, state]) OVER (PARTITION BY customer_id ORDER BY batch)
        IS DISTINCT FROM [address, city, state]
)
SELECT customer_id, (row_number() OVER by_batch)::INTEGER AS version, address, city, state,
       batch AS valid_from, lead(batch) OVER by_batch AS valid_to
FROM moves
WINDOW by_batch AS (PARTITION BY customer_id ORDER BY batch)
