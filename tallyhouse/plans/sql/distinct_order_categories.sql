-- uses: join_category
SELECT DISTINCT order_id, category
FROM join_category
