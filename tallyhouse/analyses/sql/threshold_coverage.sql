-- uses: join_delivered, delivery_time_review_score
WITH sizes(dimension, size, weight) AS (
    SELECT 'seller', count(DISTINCT order_id), sum(price::DECIMAL(24, 6)) FROM join_delivered GROUP BY seller_id
    UNION ALL SELECT 'category', count(*), count(*) FROM delivery_time_review_score GROUP BY product_category
),
candidates AS (
    SELECT dimension, unnest([1, 5, 10, 20, 30, 50, 100])::BIGINT AS min_orders
    FROM (VALUES ('seller'), ('category')) AS dimensions(dimension)
)
SELECT
    dimension,
    min_orders,
    count(*) FILTER (size >= min_orders) AS groups_kept,
    avg((size >= min_orders)::INT) AS group_share,
    sum(if(size >= min_orders, weight, 0))::DOUBLE / nullif(sum(weight), 0)::DOUBLE AS weight_share
FROM candidates
LEFT JOIN sizes USING (dimension)
GROUP BY dimension, min_orders
