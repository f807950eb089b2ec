-- uses: non_null_count
SELECT
    count(*) AS sellers,
    median(delivered_order_count) AS median_orders,
    avg(delivered_order_count) AS mean_orders,
    avg((delivered_order_count = 1)::INT) AS single_order_share,
    count(*) FILTER (reviewed_order_count = 0) AS unreviewed_sellers
FROM non_null_count
