-- uses: category_correlations
SELECT * FROM category_correlations WHERE order_count >= 30
