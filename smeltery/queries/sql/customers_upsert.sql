-- Each customer's latest row and first batch.
-- uses: latest_customers
SELECT *
FROM latest_customers
JOIN (SELECT customer_id, min(batch) AS first_batch FROM raw_customers GROUP BY ALL) USING (customer_id)
