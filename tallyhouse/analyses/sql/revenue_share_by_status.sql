SELECT order_status, order_count, revenue::DOUBLE AS revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT order_status, count(DISTINCT order_id) AS order_count, sum(price::DECIMAL(24, 6))::DOUBLE AS revenue
    FROM raw_order_items
    JOIN raw_orders USING (order_id)
    GROUP BY order_status
)
