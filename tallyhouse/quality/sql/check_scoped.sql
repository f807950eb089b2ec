WITH scopes AS (
    SELECT 'orders' AS model, * FROM raw_orders
    UNION ALL SELECT 'delivered_orders', * FROM raw_orders WHERE order_status = 'delivered'
),
counts AS (
    SELECT
        model,
        count(order_id) - count(order_delivered_customer_date) AS not_null,
        count(*) FILTER (date_sub('day', order_purchase_timestamp, order_delivered_customer_date) < 0) AS expression
    FROM (VALUES ('orders'), ('delivered_orders')) AS models(model)
    LEFT JOIN scopes USING (model)
    GROUP BY model
)
SELECT model, 'order_delivered_customer_date' AS column_name, rule, failures, failures = 0 AS passed
FROM (UNPIVOT counts ON not_null, expression INTO NAME rule VALUE failures)
