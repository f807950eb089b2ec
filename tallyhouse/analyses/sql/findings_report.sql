-- uses: repeat_rate_overall, reorder_gap_distribution, same_day_reorder_share, retention_by_review_score
-- uses: category_totals, seller_revenue_quality_corr, delivery_review_corr
SELECT 1::BIGINT AS question, 'repeat_rate' AS metric, repeat_rate AS value FROM repeat_rate_overall
UNION ALL SELECT 2, 'median_gap_days', median_days FROM reorder_gap_distribution
UNION ALL SELECT 2, 'mean_gap_days', mean_days FROM reorder_gap_distribution
UNION ALL SELECT 2, 'same_day_share', zero_gap_share FROM same_day_reorder_share
UNION ALL SELECT 3, 'reorder_rate_spread', max(reorder_rate) - min(reorder_rate) FROM retention_by_review_score
WHERE first_order_review_score BETWEEN 1 AND 5
UNION ALL SELECT 4, 'largest_rank_shift', max(abs(revenue_rank - order_count_rank)) FROM category_totals
UNION ALL SELECT 5, 'revenue_on_time_corr', revenue_on_time_corr FROM seller_revenue_quality_corr
UNION ALL SELECT 5, 'revenue_score_corr', revenue_score_corr FROM seller_revenue_quality_corr
UNION ALL SELECT 6, 'delivery_score_corr', correlation FROM delivery_review_corr
