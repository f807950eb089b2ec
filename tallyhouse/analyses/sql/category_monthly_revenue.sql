-- uses: join_category, filter_status
WITH months AS (
    SELECT
        category,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        sum(price::DECIMAL(24, 6)) AS revenue,
        count(DISTINCT order_id) AS order_count
    FROM join_category
    JOIN filter_status USING (order_id)
    GROUP BY ALL
)
SELECT
    m.* REPLACE (m.revenue::DOUBLE AS revenue),
    rank() OVER (PARTITION BY m.purchase_month ORDER BY m.revenue DESC) AS revenue_rank,
    (m.revenue - coalesce(earlier.revenue, 0))::DOUBLE AS revenue_change
FROM months AS m
LEFT JOIN months AS earlier
    ON earlier.category = m.category AND earlier.purchase_month + INTERVAL 1 MONTH = m.purchase_month
