-- uses: category_totals
SELECT category, order_count, revenue::DOUBLE AS revenue, revenue_rank, order_count_rank
FROM category_totals
