-- uses: category_correlations
SELECT category, order_count, order_count / sum(order_count) OVER () AS row_share, correlation
FROM category_correlations
ORDER BY order_count DESC, category
LIMIT 4
