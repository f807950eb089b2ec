-- uses: round_measures
SELECT
    seller_id,
    max(rounded) FILTER (measure = 'on_time_rate') AS on_time_rate,
    max(rounded) FILTER (measure = 'avg_days_early') AS avg_days_early,
    max(rounded) FILTER (measure = 'avg_review_score') AS avg_review_score
FROM round_measures
GROUP BY seller_id
