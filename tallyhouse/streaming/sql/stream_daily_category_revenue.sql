-- uses: join_category, filter_status
SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    category,
    count(*) AS line_count,
    sum(price::DECIMAL(24, 6))::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM join_category)
JOIN filter_status USING (order_id)
GROUP BY ALL
