-- uses: order_histories
SELECT
    customer_unique_id,
    first(order_id ORDER BY order_sequence) AS order_id,
    min(order_purchase_timestamp) AS order_purchase_timestamp,
    first(customer_state ORDER BY order_sequence) AS customer_state,
    last(order_id ORDER BY order_sequence) AS second_order_id,
    max(order_purchase_timestamp) AS second_order_timestamp
FROM order_histories
WHERE customer_unique_id IS NOT NULL AND total_orders >= 2 AND order_sequence <= 2
GROUP BY customer_unique_id
