-- uses: project_columns
SELECT
    source_category AS product_category_name,
    coalesce(english_category, source_category, 'uncategorized') AS category,
    count(*) AS product_count
FROM project_columns
GROUP BY ALL
