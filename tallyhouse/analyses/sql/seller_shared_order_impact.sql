-- uses: order_seller_outcomes
SELECT
    seller_id,
    count(*) FILTER (sellers = 1) AS sole_orders,
    count(*) FILTER (sellers > 1) AS shared_orders,
    avg(on_time_flag) FILTER (sellers = 1) AS sole_on_time_rate,
    avg(on_time_flag) FILTER (sellers > 1) AS shared_on_time_rate,
    avg(review_score) FILTER (sellers = 1) AS sole_review_score,
    avg(review_score) FILTER (sellers > 1) AS shared_review_score
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS sellers FROM order_seller_outcomes)
GROUP BY seller_id
