-- uses: category_totals
SELECT
    category,
    if(order_count_rank > revenue_rank, 'revenue_led', 'volume_led') AS direction,
    order_count_rank - revenue_rank AS rank_shift,
    revenue_rank,
    order_count_rank,
    order_count,
    revenue::DOUBLE / order_count AS revenue_per_order
FROM category_totals
WHERE rank_shift <> 0
QUALIFY row_number() OVER (PARTITION BY direction ORDER BY abs(rank_shift) DESC, category) <= 5
