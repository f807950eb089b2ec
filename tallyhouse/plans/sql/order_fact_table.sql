-- uses: latest_review
WITH totals AS (
    SELECT
        o.*,
        (SELECT count(*) FROM raw_order_items WHERE order_id = o.order_id) AS line_count,
        (SELECT count(DISTINCT seller_id) FROM raw_order_items WHERE order_id = o.order_id) AS seller_count,
        (SELECT coalesce(sum(price::DECIMAL(24, 6)), 0) FROM raw_order_items WHERE order_id = o.order_id) AS items,
        (SELECT coalesce(sum(freight_value::DECIMAL(24, 6)), 0) FROM raw_order_items WHERE order_id = o.order_id)
            AS freight,
        (SELECT coalesce(sum(payment_value::DECIMAL(24, 6)), 0) FROM raw_order_payments WHERE order_id = o.order_id)
            AS paid
    FROM raw_orders AS o
)
SELECT
    order_id,
    order_status,
    order_purchase_timestamp::DATE AS purchase_date,
    customer_unique_id,
    customer_state,
    line_count,
    seller_count,
    items::DOUBLE AS item_total,
    freight::DOUBLE AS freight_total,
    paid::DOUBLE AS paid_total,
    (paid - items - freight)::DOUBLE AS balance,
    review_score
FROM totals
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN latest_review USING (order_id)
