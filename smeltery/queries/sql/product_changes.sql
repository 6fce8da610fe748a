-- The product rows that are the first or differ from the nearest earlier batch.
-- uses: silver_products
SELECT n.product_id, n.batch, if(o.batch IS NULL, 'new', 'changed') AS change, n.product_name, n.category, n.price,
       o.product_name AS old_name, o.category AS old_category, o.price AS old_price
FROM silver_products AS n
ASOF LEFT JOIN silver_products AS o ON o.product_id = n.product_id AND o.batch < n.batch
WHERE o.batch IS NULL
   OR o.product_name IS DISTINCT FROM n.product_name
   OR o.category IS DISTINCT FROM n.category
   OR o.price IS DISTINCT FROM n.price
