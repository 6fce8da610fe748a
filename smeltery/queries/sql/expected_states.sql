-- The customers' states in the batches that lack a default state in gold, or else a fallback.
-- uses: silver_customers, missing_gold_folders
WITH pending AS (SELECT batch FROM missing_gold_folders WHERE state IN ('CA', 'FL', 'GA')),
found AS (SELECT DISTINCT state FROM silver_customers WHERE state <> '' AND batch IN (FROM pending))
SELECT state, 'customers' AS origin FROM found
UNION ALL
SELECT 'Unknown', 'fallback' WHERE EXISTS (FROM pending) AND NOT EXISTS (FROM found)
UNION ALL
SELECT unnest(['CA', 'FL', 'GA']), 'default' WHERE NOT EXISTS (FROM pending)
