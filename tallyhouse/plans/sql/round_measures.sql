-- Rounding is done on whole numbers, because rounding a double misplaces exact halves such as 803 / 200.
-- uses: order_seller_outcomes
WITH outcomes(seller_id, measure, scale, value) AS (
    SELECT seller_id, 'on_time_rate', 10000, on_time_flag FROM order_seller_outcomes
    UNION ALL SELECT seller_id, 'avg_days_early', 10, days_early FROM order_seller_outcomes
    UNION ALL SELECT seller_id, 'avg_review_score', 100, review_score FROM order_seller_outcomes
)
SELECT
    seller_id,
    measure,
    avg(value) AS exact,
    sign(sum(value)) * ((2 * abs(sum(value)) * scale + count(value)) // (2 * count(value))) / scale AS rounded
FROM outcomes
GROUP BY seller_id, measure, scale
