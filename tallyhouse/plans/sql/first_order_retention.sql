-- uses: order_histories, latest_review
SELECT customer_unique_id, total_orders >= 2 AS reordered, review_score AS first_order_review_score
FROM order_histories
LEFT JOIN latest_review USING (order_id)
WHERE order_sequence = 1
