-- The latest orders whose total is not the sum of their latest items.
-- uses: latest_orders, latest_order_items
WITH sums AS (
    SELECT order_id, total_amount, sum(quantity * unit_price::DECIMAL(28, 2)) AS items_total,
           count(order_item_id) AS n_items, bool_or(quantity IS NULL OR unit_price IS NULL) AS has_gap
    FROM latest_orders
    LEFT JOIN latest_order_items USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN n_items = 0 THEN 'no_items'
            WHEN total_amount IS NULL OR has_gap THEN 'incomplete'
            WHEN total_amount <> items_total THEN 'mismatch' END AS finding,
       total_amount, items_total, total_amount - items_total AS difference, n_items
FROM sums
WHERE finding IS NOT NULL
