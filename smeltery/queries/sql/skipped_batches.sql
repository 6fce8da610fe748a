-- The batches without facts, by the first thing they lack.
-- uses: gold_run_audit
SELECT batch,
       CASE WHEN n_orders = 0 THEN 'no_orders'
            WHEN n_items = 0 THEN 'no_items'
            WHEN n_products = 0 THEN 'no_products'
            ELSE 'no_facts' END AS reason
FROM gold_run_audit
WHERE n_facts = 0
