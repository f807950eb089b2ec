-- uses: order_histories
SELECT order_id, customer_unique_id, order_sequence, total_orders, days_since_previous
FROM order_histories
WHERE customer_unique_id IS NOT NULL
