-- By brute force: all pairs of products in each order, counted.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE quantity > 0)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n_orders AS n_a, b.n_orders AS n_b,
       n_both * (SELECT count(DISTINCT order_id) FROM baskets) / (n_a * n_b) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b
HAVING n_both >= 3
