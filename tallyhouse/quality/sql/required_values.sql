-- One row per staged row and required column, saying whether the value is missing.
WITH flags AS (
    SELECT 'customers' AS model, customer_id AS row_key, COLUMNS(*) IS NULL FROM raw_customers
    UNION ALL BY NAME
    SELECT 'geolocation' AS model, geolocation_zip_code_prefix::VARCHAR AS row_key, COLUMNS(*) IS NULL
    FROM raw_geolocation
    UNION ALL BY NAME
    SELECT 'order_items' AS model, order_id || '-' || order_item_id AS row_key, COLUMNS(*) IS NULL FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS model, order_id || '-' || payment_sequential AS row_key, COLUMNS(*) IS NULL
    FROM raw_order_payments
    UNION ALL BY NAME
    SELECT
        'order_reviews' AS model,
        review_id || '-' || order_id AS row_key,
        COLUMNS(* EXCLUDE (review_comment_title, review_comment_message)) IS NULL
    FROM raw_order_reviews
    UNION ALL BY NAME
    SELECT
        'orders' AS model,
        order_id AS row_key,
        COLUMNS(* EXCLUDE (order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)) IS NULL
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'products' AS model, product_id AS row_key, product_id IS NULL AS product_id FROM raw_products
    UNION ALL BY NAME
    SELECT 'sellers' AS model, seller_id AS row_key, COLUMNS(*) IS NULL FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'category_translation' AS model, product_category_name AS row_key, COLUMNS(*) IS NULL
    FROM raw_category_translation
)
UNPIVOT flags ON COLUMNS(* EXCLUDE (model, row_key)) INTO NAME column_name VALUE is_missing
