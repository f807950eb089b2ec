WITH keys(table_name, key_column, row_count, variants) AS (
    SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT r) FROM raw_order_reviews AS r GROUP BY order_id
    UNION ALL
    SELECT 'order_reviews', 'review_id', count(*), count(DISTINCT r) FROM raw_order_reviews AS r GROUP BY review_id
    UNION ALL
    SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*), count(DISTINCT g)
    FROM raw_geolocation AS g
    GROUP BY geolocation_zip_code_prefix
)
SELECT
    table_name,
    key_column,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(row_count - variants), 0)::BIGINT AS duplicate_rows,
    count(row_count) AS distinct_keys,
    count(*) FILTER (row_count > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    max(row_count) AS max_rows_per_key,
    avg(variants) AS mean_variants_per_key
FROM (
    VALUES ('order_reviews', 'order_id'), ('order_reviews', 'review_id'), ('geolocation', 'geolocation_zip_code_prefix')
) AS profiled(table_name, key_column)
LEFT JOIN keys USING (table_name, key_column)
GROUP BY table_name, key_column
