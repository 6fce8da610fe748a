-- The changes of status between an order's batches.
-- uses: newest_orders
SELECT batch, from_status, order_status AS to_status, count(*) AS n_orders, sum(coalesce(total_amount, 0)) AS amount
FROM (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY batch) AS from_status
    FROM newest_orders
    WHERE order_status IS NOT NULL
)
WHERE from_status IS DISTINCT FROM order_status
GROUP BY ALL
