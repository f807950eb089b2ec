WITH comments(review_id, order_id, column_name, raw_value) AS (
    SELECT review_id, order_id, 'review_comment_title', review_comment_title FROM raw_order_reviews
    UNION ALL SELECT review_id, order_id, 'review_comment_message', review_comment_message FROM raw_order_reviews
)
SELECT *, nullif(regexp_replace(raw_value, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '') AS staged_value
FROM comments
WHERE raw_value IS DISTINCT FROM staged_value
