-- uses: delivery_time_review_score
SELECT
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    count(review_score) AS scored_rows,
    nullif(corr(delivery_time_days, review_score), 'NaN') AS correlation
FROM delivery_time_review_score
