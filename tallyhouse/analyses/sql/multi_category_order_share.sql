-- uses: delivery_time_review_score
SELECT
    count(*) AS order_count,
    count(*) FILTER (categories > 1) AS multi_category_orders,
    avg((categories > 1)::INT) AS multi_category_share
FROM (SELECT count(*) AS categories FROM delivery_time_review_score GROUP BY order_id)
