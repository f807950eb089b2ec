-- uses: join_category, order_outcomes
SELECT DISTINCT order_id, category AS product_category, delivery_time_days, review_score
FROM join_category
JOIN order_outcomes USING (order_id)
WHERE delivery_time_days IS NOT NULL
