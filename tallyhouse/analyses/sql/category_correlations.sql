-- The correlation of delivery time with review score in every category, however small.
-- uses: delivery_time_review_score
SELECT
    product_category AS category,
    count(*) AS order_count,
    count(review_score) AS scored_orders,
    nullif(corr(delivery_time_days, review_score), 'NaN') AS correlation
FROM delivery_time_review_score
GROUP BY category
