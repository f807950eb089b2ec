-- uses: order_histories
SELECT customer_unique_id, customer_state AS first_order_state, total_orders >= 2 AS reordered
FROM order_histories
WHERE customer_unique_id IS NOT NULL AND order_sequence = 1
