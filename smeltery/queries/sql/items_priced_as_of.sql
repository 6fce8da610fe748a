-- The newest items with their product's price from the same or the nearest earlier batch.
-- uses: newest_order_items, silver_products
SELECT i.batch, order_item_id, i.product_id, unit_price, p.batch AS price_batch, price AS list_price,
       (price::DECIMAL(19, 2) - unit_price)::DECIMAL(19, 2) AS markdown
FROM newest_order_items AS i
ASOF LEFT JOIN silver_products AS p ON p.product_id = i.product_id AND p.batch <= i.batch
