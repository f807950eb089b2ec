-- uses: non_null_count
SELECT seller_id, delivered_order_count, delivered_order_count >= 10 AS meets_min_order_threshold
FROM non_null_count
