-- uses: key_occurrences
SELECT model, key_value, occurrences
FROM key_occurrences
WHERE occurrences > 1
