-- uses: first_order_retention, delivery_time_review_score
WITH scores(model, column_name, score) AS (
    SELECT 'first_order_retention', 'first_order_review_score', first_order_review_score FROM first_order_retention
    UNION ALL SELECT 'delivery_time_review_score', 'review_score', review_score FROM delivery_time_review_score
)
SELECT model, column_name, score::VARCHAR AS value, count(*) AS row_count
FROM scores
WHERE score NOT BETWEEN 1 AND 5
GROUP BY ALL
