-- The orders whose latest row is a sale.
-- uses: latest_orders
SELECT * FROM latest_orders WHERE order_status <> 'CANCELLED'
