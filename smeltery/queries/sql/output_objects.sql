-- The listed objects that a job wrote, each with the batch folder it is in.
SELECT *
FROM (
    SELECT *, regexp_extract(
        path,
        '^((Bronze|Silver|Silver/quarantine)/raw_(customers|orders|order_items|products)|Gold/fact_sales/[^/]+)/[^/]+/'
    ) AS folder
    FROM bucket_objects
)
WHERE folder != ''
