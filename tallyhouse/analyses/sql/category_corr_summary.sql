-- uses: delivery_review_corr_by_category
SELECT
    count(*) AS categories,
    count(*) FILTER (correlation < 0) AS negative_categories,
    count(*) FILTER (correlation > 0) AS positive_categories,
    min(correlation) AS min_correlation,
    max(correlation) AS max_correlation,
    nullif(corr(order_count, abs(correlation)), 'NaN') AS size_strength_corr
FROM delivery_review_corr_by_category
