-- Each count is first a column called "<column> <rule>".
-- uses: customer_repeat_rate, time_between_orders, first_order_retention
-- uses: category_revenue_and_volume, seller_performance, delivery_time_review_score
WITH counts AS (
    SELECT
        'customer_repeat_rate' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (copies))) AS "\0 not_null",
        count(DISTINCT customer_unique_id) FILTER (copies > 1) AS "customer_unique_id unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS copies FROM customer_repeat_rate)
    UNION ALL BY NAME
    SELECT
        'time_between_orders' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (copies))) AS "\0 not_null",
        count(DISTINCT customer_unique_id) FILTER (copies > 1) AS "customer_unique_id unique",
        count(*) FILTER (days_between_orders < 0) AS "days_between_orders expression"
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS copies FROM time_between_orders)
    UNION ALL BY NAME
    SELECT
        'first_order_retention' AS model,
        count(*) - count(COLUMNS(['customer_unique_id', 'reordered'])) AS "\0 not_null",
        count(DISTINCT customer_unique_id) FILTER (copies > 1) AS "customer_unique_id unique",
        count(DISTINCT first_order_review_score) FILTER (first_order_review_score NOT BETWEEN 1 AND 5)
            AS "first_order_review_score accepted_values"
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS copies FROM first_order_retention)
    UNION ALL BY NAME
    SELECT
        'category_revenue_and_volume' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (copies, revenue_rank, order_count_rank))) AS "\0 not_null",
        count(DISTINCT product_category_name_english) FILTER (copies > 1) AS "product_category_name_english unique",
        count(*) FILTER (order_count < 0) AS "order_count expression",
        count(*) FILTER (total_revenue < 0) AS "total_revenue expression"
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_category_name_english) AS copies FROM category_revenue_and_volume
    )
    UNION ALL BY NAME
    SELECT
        'seller_performance' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (copies, avg_days_early, avg_review_score))) AS "\0 not_null",
        count(DISTINCT seller_id) FILTER (copies > 1) AS "seller_id unique",
        count(*) FILTER (delivered_order_count < 1) AS "delivered_order_count expression",
        count(*) FILTER (total_revenue < 0) AS "total_revenue expression",
        count(*) FILTER (on_time_rate NOT BETWEEN 0 AND 1) AS "on_time_rate expression",
        count(*) FILTER (avg_review_score NOT BETWEEN 1 AND 5) AS "avg_review_score expression",
        count(*) FILTER (reviewed_order_count < 0) AS "reviewed_order_count expression",
        count(*) FILTER (revenue_rank < 1) AS "revenue_rank expression"
    FROM (SELECT *, count(*) OVER (PARTITION BY seller_id) AS copies FROM seller_performance)
    UNION ALL BY NAME
    SELECT
        'delivery_time_review_score' AS model,
        count(*) - count(COLUMNS(* EXCLUDE (review_score))) AS "\0 not_null",
        count(*) FILTER (delivery_time_days < 0) AS "delivery_time_days expression",
        count(DISTINCT review_score) FILTER (review_score NOT BETWEEN 1 AND 5) AS "review_score accepted_values"
    FROM delivery_time_review_score
)
SELECT
    model, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS rule, failures, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model)) INTO NAME label VALUE failures)
