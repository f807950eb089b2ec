-- uses: order_outcomes
SELECT order_id, delivery_time_days, days_early
FROM order_outcomes
