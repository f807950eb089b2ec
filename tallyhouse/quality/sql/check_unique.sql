-- uses: key_occurrences
SELECT
    model, column_name, if(column_name = 'surrogate_key', md5(key_value), key_value) AS value, occurrences AS row_count
FROM key_occurrences
WHERE occurrences > 1
