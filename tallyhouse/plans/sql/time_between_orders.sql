-- uses: pair_first_second
SELECT
    customer_unique_id,
    order_id AS first_order_id,
    order_purchase_timestamp AS first_order_timestamp,
    second_order_id,
    second_order_timestamp,
    date_sub('day', order_purchase_timestamp, second_order_timestamp) AS days_between_orders
FROM pair_first_second
