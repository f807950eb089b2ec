-- uses: time_between_orders
WITH baskets AS (
    SELECT order_id, list_sort(list(DISTINCT [product_id, seller_id])) AS offers, list(seller_id) AS sellers
    FROM raw_order_items
    GROUP BY order_id
)
SELECT
    customer_unique_id,
    first_order_id,
    second_order_id,
    date_sub('second', first_order_timestamp, second_order_timestamp) AS gap_seconds,
    CASE
        WHEN a.order_id IS NULL OR b.order_id IS NULL THEN 'no_lines'
        WHEN a.offers = b.offers THEN 'duplicate_submission'
        WHEN NOT list_has_any(a.sellers, b.sellers) THEN 'split_cart'
        ELSE 'rebuy'
    END AS cause
FROM time_between_orders
LEFT JOIN baskets AS a ON a.order_id = first_order_id
LEFT JOIN baskets AS b ON b.order_id = second_order_id
WHERE days_between_orders = 0
