-- uses: order_seller_outcomes
SELECT
    seller_id,
    count(*) AS delivered_order_count,
    count(days_early) AS dated_order_count,
    count(review_score) AS reviewed_order_count
FROM order_seller_outcomes
GROUP BY seller_id
