-- uses: seller_performance
SELECT
    count(*) AS sellers,
    count(avg_review_score) AS scored_sellers,
    nullif(corr(total_revenue, on_time_rate), 'NaN') AS revenue_on_time_corr,
    nullif(corr(total_revenue, avg_review_score), 'NaN') AS revenue_score_corr
FROM seller_performance
WHERE meets_min_order_threshold
