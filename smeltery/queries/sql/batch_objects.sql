-- The listed objects that lie in a batch folder of a table or of a gold state.
SELECT *, split_part(path, '/', 1) AS layer, split_part(path, '/', 2) AS table_name,
       if(layer = 'Gold', split_part(path, '/', 3), NULL) AS state,
       split_part(path, '/', if(layer = 'Gold', 4, 3)) AS batch
FROM bucket_objects
WHERE regexp_matches(
    path, '^((Raw|Bronze|Silver)/raw_(customers|orders|order_items|products)|Gold/fact_sales/[^/]+)/[^/]+/'
)
