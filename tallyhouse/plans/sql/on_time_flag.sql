-- uses: order_outcomes
SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date, on_time_flag
FROM order_outcomes
