-- Active customers and revenue by first week and weeks since.
-- uses: dated_facts
WITH firsts AS (
    SELECT customer_id, date_trunc('week', min(sales_date))::DATE AS cohort_week FROM dated_facts GROUP BY ALL
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_week, ((sales_date - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention,
       sum(coalesce(order_total, 0)) AS revenue
FROM dated_facts
JOIN firsts USING (customer_id)
JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
