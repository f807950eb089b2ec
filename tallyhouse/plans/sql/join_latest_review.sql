-- uses: latest_review
SELECT order_id, order_status, review_score
FROM raw_orders
LEFT JOIN latest_review USING (order_id)
