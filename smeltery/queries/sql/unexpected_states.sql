-- The silver customers' states outside the trading states.
-- uses: silver_customers
SELECT state, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM silver_customers
WHERE state NOT IN ('', 'CA', 'FL', 'GA', 'IL', 'MA', 'NC', 'NY', 'OH', 'TX', 'WA')
GROUP BY ALL
