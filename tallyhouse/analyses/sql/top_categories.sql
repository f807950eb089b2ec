-- uses: category_totals
SELECT
    category,
    round(revenue, 2)::DOUBLE AS total_revenue,
    order_count,
    revenue_rank,
    order_count_rank,
    abs(revenue_rank - order_count_rank) AS rank_distance
FROM category_totals
ORDER BY revenue DESC, category
LIMIT 7
