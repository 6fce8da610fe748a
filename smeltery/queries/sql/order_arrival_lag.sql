-- The orders of each batch that no earlier batch has, by days since their order date.
-- uses: newest_orders
SELECT batch,
       (try_cast(regexp_extract(batch, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
        - try_cast(regexp_extract(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE))::INTEGER AS lag_days,
       count(*) AS n_orders, sum(coalesce(total_amount, 0)) AS amount
FROM (FROM newest_orders QUALIFY batch = min(batch) OVER (PARTITION BY order_id))
GROUP BY ALL
