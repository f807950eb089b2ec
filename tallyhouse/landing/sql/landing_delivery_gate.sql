-- uses: expected_files
SELECT
    delivery_id,
    count(*) FILTER (file_name LIKE '%.csv') AS csv_files,
    csv_files - count(table_name) AS unmapped_files,
    9 - count(table_name) AS missing_files,
    count(*) FILTER (file_name LIKE '%.csv' AND content = '') AS empty_files,
    csv_files = 9 AND unmapped_files + missing_files + empty_files = 0 AS accepted
FROM landing_files
LEFT JOIN expected_files USING (file_name)
GROUP BY delivery_id
