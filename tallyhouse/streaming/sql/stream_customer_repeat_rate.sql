-- uses: order_histories, time_between_orders
SELECT
    customer_unique_id,
    order_id AS first_order_id,
    customer_state AS first_order_state,
    total_orders,
    total_orders >= 2 AS reordered,
    days_between_orders
FROM order_histories
LEFT JOIN time_between_orders USING (customer_unique_id)
WHERE customer_unique_id IS NOT NULL AND order_sequence = 1
