-- Every delivered order with how its delivery went and how it was reviewed.
-- uses: latest_review
SELECT
    o.*,
    coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)::BIGINT AS on_time_flag,
    date_sub('day', order_delivered_customer_date, order_estimated_delivery_date) AS days_early,
    date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS delivery_time_days,
    review_score
FROM raw_orders AS o
LEFT JOIN latest_review USING (order_id)
WHERE order_status = 'delivered'
