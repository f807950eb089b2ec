WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS extracted_at FROM raw_orders
    UNION ALL SELECT * FROM raw_order_updates
),
newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST) = 1
),
different AS (SELECT * EXCLUDE (extracted_at) FROM newest EXCEPT SELECT * FROM raw_orders)
SELECT
    *,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'inserted'
        WHEN order_id IN (SELECT order_id FROM different) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM newest
