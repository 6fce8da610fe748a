-- All items minus the invalid ones, with the copies that remain of each.
WITH items AS (SELECT * EXCLUDE (file_name) FROM raw_order_items)
SELECT *, count(*) AS copies
FROM (FROM items EXCEPT ALL FROM items WHERE quantity < 0)
GROUP BY ALL
