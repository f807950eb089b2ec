-- uses: expected_files
SELECT
    delivery_id,
    count(*) AS files_seen,
    count(table_name) FILTER (content <> '') AS tables_ready,
    count(*) FILTER (table_name IS NULL AND file_name LIKE '%.csv') AS unmapped_files,
    CASE
        WHEN unmapped_files > 0 OR tables_ready < count(table_name) THEN 'blocked'
        WHEN tables_ready = 9 THEN 'complete'
        ELSE 'waiting'
    END AS state,
    if(state = 'complete', max(landed_at) FILTER (table_name IS NOT NULL), NULL) AS completed_at
FROM landing_files
LEFT JOIN expected_files USING (file_name)
GROUP BY delivery_id
