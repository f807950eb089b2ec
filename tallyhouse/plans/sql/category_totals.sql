-- Delivered orders, lines and exact revenue per category, with both ranks.
-- uses: join_category
WITH totals AS (
    SELECT category, count(DISTINCT order_id) AS order_count, count(*) AS lines, sum(price::DECIMAL(24, 6)) AS revenue
    FROM join_category
    WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
    GROUP BY category
)
SELECT
    *,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY order_count DESC) AS order_count_rank
FROM totals
