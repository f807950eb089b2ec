-- A full rebuild on the merged orders, set against one on the original orders.
-- uses: join_category, order_updates_merge, category_totals
WITH rebuilt AS (
    SELECT category, count(DISTINCT order_id) AS order_count, sum(price::DECIMAL(24, 6)) AS revenue
    FROM join_category
    JOIN order_updates_merge USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY category
)
SELECT
    category,
    coalesce(rebuilt.order_count, 0) AS order_count,
    coalesce(rebuilt.revenue, 0)::DOUBLE AS total_revenue,
    coalesce(rebuilt.order_count, 0) - coalesce(original.order_count, 0) AS order_count_change,
    (coalesce(rebuilt.revenue, 0) - coalesce(original.revenue, 0))::DOUBLE AS revenue_change
FROM rebuilt
FULL JOIN category_totals AS original USING (category)
