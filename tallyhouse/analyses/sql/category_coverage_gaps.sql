-- uses: project_columns, join_delivered
WITH lines AS (
    SELECT source_category, price::DECIMAL(24, 6) AS price
    FROM join_delivered
    LEFT JOIN project_columns USING (product_id)
),
gaps(gap, name, product_count) AS (
    SELECT 'untranslated', source_category, count(*)
    FROM project_columns
    WHERE source_category IS NOT NULL AND english_category IS NULL
    GROUP BY source_category
    UNION ALL
    SELECT 'no_category', NULL, count(*) FROM project_columns WHERE source_category IS NULL
),
valued AS (
    SELECT
        gap,
        coalesce(name, 'uncategorized') AS category,
        product_count,
        (SELECT coalesce(sum(price), 0) FROM lines WHERE source_category IS NOT DISTINCT FROM name)::DOUBLE AS revenue
    FROM gaps
)
SELECT *, revenue / (SELECT nullif(sum(price), 0)::DOUBLE FROM lines) AS revenue_share
FROM valued
