-- uses: order_sequence
SELECT order_id, customer_unique_id, total_orders
FROM order_sequence
