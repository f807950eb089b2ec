WITH counts(child_table, child_column, parent_table, child_rows, orphans) AS (
    SELECT 'orders', 'customer_id', 'customers', count(*), list(customer_id) FILTER (parent.customer_id IS NULL)
    FROM raw_orders LEFT JOIN raw_customers AS parent USING (customer_id)
    UNION ALL
    SELECT 'order_items', 'order_id', 'orders', count(*), list(order_id) FILTER (parent.order_id IS NULL)
    FROM raw_order_items LEFT JOIN raw_orders AS parent USING (order_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', 'orders', count(*), list(order_id) FILTER (parent.order_id IS NULL)
    FROM raw_order_payments LEFT JOIN raw_orders AS parent USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'orders', count(*), list(order_id) FILTER (parent.order_id IS NULL)
    FROM raw_order_reviews LEFT JOIN raw_orders AS parent USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', count(*), list(product_id) FILTER (parent.product_id IS NULL)
    FROM raw_order_items LEFT JOIN raw_products AS parent USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', 'sellers', count(*), list(seller_id) FILTER (parent.seller_id IS NULL)
    FROM raw_order_items LEFT JOIN raw_sellers AS parent USING (seller_id)
)
SELECT
    * EXCLUDE (orphans),
    coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(len(list_distinct(orphans)), 0) AS orphan_keys
FROM counts
