SELECT
    md5(review_id || '-' || order_id) AS surrogate_key,
    review_id,
    order_id,
    review_score,
    nullif(regexp_replace(review_comment_title, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '')
        AS review_comment_title,
    nullif(regexp_replace(review_comment_message, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '')
        AS review_comment_message,
    review_creation_date::DATE AS review_creation_date,
    review_answer_timestamp
FROM raw_order_reviews
