-- The sales facts that have an order date, with that date.
-- uses: fact_sales
SELECT *, strptime(order_date, '%Y%m%d')::DATE AS sales_date FROM fact_sales WHERE order_date IS NOT NULL
