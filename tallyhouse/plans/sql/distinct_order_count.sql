-- uses: category_totals
SELECT category, order_count, lines AS line_count
FROM category_totals
