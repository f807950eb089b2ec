-- uses: expected_files
WITH wanted AS (
    SELECT delivery_id, unnest((SELECT list(file_name) FROM expected_files)) AS file_name
    FROM (SELECT DISTINCT delivery_id FROM landing_files)
)
SELECT
    delivery_id,
    file_name,
    file_id,
    table_name,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN table_name IS NULL THEN 'unmapped' ELSE 'ok' END AS status
FROM wanted
FULL JOIN (SELECT * FROM landing_files WHERE file_name LIKE '%.csv') USING (delivery_id, file_name)
LEFT JOIN expected_files USING (file_name)
