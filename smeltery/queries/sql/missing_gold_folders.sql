-- For each batch of silver orders, the trading states that have no gold folder.
-- uses: batch_objects
SELECT batch, unnest(['CA', 'FL', 'GA', 'IL', 'MA', 'NC', 'NY', 'OH', 'TX', 'WA']) AS state
FROM batch_objects
WHERE layer = 'Silver' AND table_name = 'raw_orders'
EXCEPT
SELECT batch, state FROM batch_objects
