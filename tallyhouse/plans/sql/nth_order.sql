-- uses: order_histories
SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_state
FROM order_histories
WHERE customer_unique_id IS NOT NULL AND order_sequence = 2
