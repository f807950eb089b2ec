-- uses: threshold_coverage
SELECT min_orders, groups_kept AS categories_kept, group_share AS category_share, weight_share AS volume_share
FROM threshold_coverage
WHERE dimension = 'category' AND min_orders >= 10
