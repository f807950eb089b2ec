-- uses: required_values
SELECT model, column_name, row_key
FROM required_values
WHERE is_missing
