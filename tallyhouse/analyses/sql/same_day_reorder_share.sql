-- uses: time_between_orders
SELECT
    count(*) AS repeat_customers,
    count(*) FILTER (second_order_timestamp < first_order_timestamp + INTERVAL 24 HOUR) AS zero_gap_customers,
    zero_gap_customers / nullif(repeat_customers, 0) AS zero_gap_share,
    count(*) FILTER (first_order_timestamp::DATE = second_order_timestamp::DATE) AS same_date_customers,
    same_date_customers / nullif(repeat_customers, 0) AS same_date_share
FROM time_between_orders
