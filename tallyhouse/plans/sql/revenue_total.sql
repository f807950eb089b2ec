-- uses: category_totals
SELECT category, round(revenue, 2)::DOUBLE AS total_revenue
FROM category_totals
