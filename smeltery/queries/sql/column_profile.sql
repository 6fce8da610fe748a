-- Counts and lengths of every delivered column per batch.
WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, full_name, email, address, city, state))
    UNION ALL
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name))::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, order_date, customer_id, total_amount, order_status))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name))::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_item_id, order_id, product_id, quantity, unit_price))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name))::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, product_name, category, price))
)
SELECT table_name, batch, column_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct,
       max(length(value)) FILTER (NOT regexp_matches(column_name, '(_id|quantity|amount|price)$'))::INT AS max_length
FROM cells
GROUP BY table_name, batch, column_name
