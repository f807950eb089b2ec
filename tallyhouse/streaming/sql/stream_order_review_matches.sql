SELECT DISTINCT
    o.order_id,
    review_id,
    review_score,
    date_sub('day', order_purchase_timestamp, review_answer_timestamp) AS days_to_answer
FROM raw_orders AS o
LEFT JOIN raw_order_reviews AS r
    ON r.order_id = o.order_id
    AND review_answer_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 60 DAY
