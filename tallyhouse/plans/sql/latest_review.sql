SELECT
    order_id,
    review_id,
    review_score,
    review_answer_timestamp,
    count(DISTINCT review_id) OVER (PARTITION BY order_id) AS submissions
FROM raw_order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_id DESC) = 1
