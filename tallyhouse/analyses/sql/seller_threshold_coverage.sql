-- uses: threshold_coverage
SELECT min_orders, groups_kept AS sellers_kept, group_share AS seller_share, weight_share AS revenue_share
FROM threshold_coverage
WHERE dimension = 'seller' AND min_orders IN (1, 5, 10, 20, 50)
