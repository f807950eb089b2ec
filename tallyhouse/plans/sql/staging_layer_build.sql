-- uses: stage_order_items, stage_order_payments, stage_order_reviews, stage_products
WITH staged AS (
    SELECT 'customers' AS model, * FROM raw_customers
    UNION ALL BY NAME SELECT 'geolocation' AS model, * FROM raw_geolocation
    UNION ALL BY NAME SELECT 'order_items' AS model, * FROM stage_order_items
    UNION ALL BY NAME SELECT 'order_payments' AS model, * FROM stage_order_payments
    UNION ALL BY NAME SELECT 'order_reviews' AS model, * FROM stage_order_reviews
    UNION ALL BY NAME SELECT 'orders' AS model, * FROM raw_orders
    UNION ALL BY NAME SELECT 'products' AS model, * FROM stage_products
    UNION ALL BY NAME SELECT 'sellers' AS model, * FROM raw_sellers
    UNION ALL BY NAME SELECT 'category_translation' AS model, * FROM raw_category_translation
),
described(model, position, column_name, column_type) AS (
    SELECT 'customers', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM raw_customers)
    UNION ALL SELECT 'geolocation', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM raw_geolocation)
    UNION ALL SELECT 'order_items', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM stage_order_items)
    UNION ALL SELECT 'order_payments', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM stage_order_payments)
    UNION ALL SELECT 'order_reviews', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM stage_order_reviews)
    UNION ALL SELECT 'orders', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM raw_orders)
    UNION ALL SELECT 'products', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM stage_products)
    UNION ALL SELECT 'sellers', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM raw_sellers)
    UNION ALL SELECT 'category_translation', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM raw_category_translation)
),
counted AS (
    UNPIVOT (
        SELECT model, [count(*), count(COLUMNS(* EXCLUDE (model))), count(DISTINCT COLUMNS(* EXCLUDE (model)))]
        FROM staged
        GROUP BY model
    ) ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE counts
)
SELECT
    model,
    column_name,
    position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    coalesce(counts[1], 0) AS row_count,
    coalesce(counts[2], 0) AS non_null,
    coalesce(counts[3], 0) AS distinct_values
FROM described
LEFT JOIN counted USING (model, column_name)
