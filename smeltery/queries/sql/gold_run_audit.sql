-- Each delivered batch's rows at every stage.
-- uses: delivered_rows, sales_detail
SELECT batch,
       (SELECT count(*) FROM silver_orders WHERE batch = b.batch) AS n_orders,
       (SELECT count(*) FROM silver_order_items WHERE batch = b.batch) AS n_items,
       (SELECT count(*) FROM silver_products WHERE batch = b.batch) AS n_products,
       (SELECT count(*) FROM silver_customers WHERE batch = b.batch) AS n_customers,
       (SELECT count(*) FROM silver_orders WHERE batch = b.batch AND order_status <> 'CANCELLED') AS n_active_orders,
       (SELECT count(*) FROM sales_detail WHERE batch = b.batch) AS n_lines,
       (SELECT count(*) FROM sales_detail WHERE batch = b.batch AND coalesce(customer_state, '') = '')
           AS n_lines_no_state,
       (SELECT count(DISTINCT order_id) FROM sales_detail WHERE batch = b.batch) AS n_facts
FROM (SELECT DISTINCT batch FROM delivered_rows) AS b
