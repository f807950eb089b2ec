-- uses: category_totals
SELECT
    category AS product_category_name_english,
    order_count,
    round(revenue, 2)::DOUBLE AS total_revenue,
    revenue_rank,
    order_count_rank
FROM category_totals
