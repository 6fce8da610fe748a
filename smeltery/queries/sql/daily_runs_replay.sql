-- Per batch, the rows whose parent had come by then, and those whose parent came later.
-- uses: child_rows
SELECT batch,
       count(*) FILTER (table_name = 'raw_orders' AND parent_batch <= batch) AS n_orders,
       count(*) FILTER (table_name = 'raw_order_items' AND parent_batch <= batch AND coalesce(quantity, 0) >= 0)
           AS n_items,
       count(*) FILTER (table_name = 'raw_order_items' AND parent_batch <= batch AND quantity < 0) AS n_quarantined,
       count(*) FILTER (table_name = 'raw_orders' AND parent_batch > batch) AS n_early_orders,
       count(*) FILTER (table_name = 'raw_order_items' AND parent_batch > batch) AS n_early_items
FROM (SELECT batch FROM raw_orders UNION SELECT batch FROM raw_order_items)
LEFT JOIN child_rows USING (batch)
GROUP BY ALL
