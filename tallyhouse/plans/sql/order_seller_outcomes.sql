-- uses: order_seller_revenue, order_outcomes
SELECT order_id, seller_id, revenue AS seller_order_revenue, on_time_flag, days_early, review_score
FROM order_seller_revenue
JOIN order_outcomes USING (order_id)
