SELECT delivery_id, count(*) FILTER (file_name LIKE '%.csv') AS csv_files, csv_files = 9 AS count_matches
FROM landing_files
GROUP BY delivery_id
