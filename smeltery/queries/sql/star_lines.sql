-- Every sold line with the versions of its customer and product that are in force in its batch, without their keys.
-- uses: sales_detail, customer_address_history, product_changes
SELECT l.batch, order_item_id, order_id, quantity, total_sales,
       c.customer_id, c.valid_from AS customer_from, c.city, c.state,
       p.product_id, p.batch AS product_from, p.category, p.price AS list_price,
       strptime(order_date, '%Y%m%d')::DATE AS sales_date
FROM sales_detail AS l
ASOF LEFT JOIN customer_address_history AS c ON c.customer_id = l.customer_id AND c.valid_from <= l.batch
ASOF LEFT JOIN product_changes AS p ON p.product_id = l.product_id AND p.batch <= l.batch
