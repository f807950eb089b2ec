-- uses: threshold_flag, rank_by_column, rounded_means, non_null_count
SELECT
    seller_id,
    delivered_order_count,
    total_revenue,
    means.* EXCLUDE (seller_id),
    reviewed_order_count,
    meets_min_order_threshold,
    revenue_rank
FROM threshold_flag
NATURAL JOIN rank_by_column
NATURAL JOIN rounded_means AS means
NATURAL JOIN non_null_count
