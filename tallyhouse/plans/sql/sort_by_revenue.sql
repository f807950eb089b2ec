-- uses: rank_by_column
SELECT seller_id, total_revenue
FROM rank_by_column
ORDER BY revenue_rank, seller_id
