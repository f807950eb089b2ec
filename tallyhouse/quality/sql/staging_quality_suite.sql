-- Holds as long as no table is empty, because the rules are taken from the rows.
-- uses: required_values, key_occurrences
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS rule, count(*) FILTER (is_missing) AS failures
    FROM required_values
    GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(*) FILTER (occurrences > 1) FROM key_occurrences GROUP BY ALL
)
