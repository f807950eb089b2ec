-- uses: seller_performance
SELECT
    quartile,
    count(*) AS sellers,
    min(total_revenue) AS min_revenue,
    max(total_revenue) AS max_revenue,
    avg(on_time_rate) AS mean_on_time_rate,
    avg(avg_review_score) AS mean_review_score,
    avg(avg_days_early) AS mean_days_early
FROM (
    SELECT *, ntile(4) OVER (ORDER BY total_revenue DESC, seller_id) AS quartile
    FROM seller_performance
    WHERE meets_min_order_threshold
)
GROUP BY quartile
