-- uses: join_delivered
SELECT seller_id, revenue::DOUBLE AS total_revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT seller_id, round(sum(price::DECIMAL(24, 6)), 2) AS revenue FROM join_delivered GROUP BY seller_id)
