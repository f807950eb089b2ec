-- uses: order_outcomes
WITH sole_sellers AS (
    SELECT order_id, any_value(seller_id) AS seller
    FROM raw_order_items
    GROUP BY order_id
    HAVING count(DISTINCT seller_id) = 1
),
grouped AS (
    SELECT
        delivery_time_days,
        review_score,
        unnest(['none', 'seller', 'state', 'seller_state']) AS control,
        unnest([[], [seller], [customer_state], [seller, customer_state]]) AS group_key
    FROM order_outcomes
    JOIN sole_sellers USING (order_id)
    JOIN raw_customers USING (customer_id)
    WHERE delivery_time_days IS NOT NULL AND review_score IS NOT NULL AND customer_state IS NOT NULL
),
centred AS (
    SELECT
        control,
        group_key,
        delivery_time_days - avg(delivery_time_days) OVER own_group AS days,
        review_score - avg(review_score) OVER own_group AS score
    FROM grouped
    WINDOW own_group AS (PARTITION BY control, group_key)
)
SELECT
    control,
    count(days) AS order_count,
    count(DISTINCT group_key) AS group_count,
    nullif(corr(days, score), 'NaN') AS correlation
FROM unnest(['none', 'seller', 'state', 'seller_state']) AS controls(control)
LEFT JOIN centred USING (control)
GROUP BY control
