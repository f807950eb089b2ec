WITH breaches AS (
    SELECT
        order_id,
        order_status,
        order_approved_at < order_purchase_timestamp AS approved_after_purchase,
        order_delivered_carrier_date < order_approved_at AS carrier_after_approval,
        order_delivered_customer_date < order_delivered_carrier_date AS delivery_after_carrier,
        order_status = 'delivered' AND date_sub('day', order_purchase_timestamp, order_delivered_customer_date) < 0
            AS delivery_days_not_negative,
        order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_has_date
    FROM raw_orders
)
SELECT order_id, rule, order_status
FROM (UNPIVOT breaches ON COLUMNS(* EXCLUDE (order_id, order_status)) INTO NAME rule VALUE is_broken)
WHERE is_broken
