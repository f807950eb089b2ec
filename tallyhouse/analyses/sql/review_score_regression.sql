-- uses: delivery_time_review_score
SELECT
    product_category AS category,
    count(review_score) AS scored_orders,
    nullif(regr_intercept(review_score, delivery_time_days), 'NaN') AS intercept,
    nullif(regr_slope(review_score, delivery_time_days), 'NaN') AS points_per_day,
    pow(nullif(corr(review_score, delivery_time_days), 'NaN'), 2) AS r_squared
FROM delivery_time_review_score
GROUP BY category
HAVING count(*) >= 30
