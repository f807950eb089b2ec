SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_state
FROM raw_orders
JOIN raw_customers USING (customer_id)
