-- No other required mart column can be null while the raw tables' keys are filled.
-- uses: customer_repeat_rate, first_order_retention
SELECT 'customer_repeat_rate' AS model, 'first_order_state' AS column_name, customer_unique_id AS row_key
FROM customer_repeat_rate
WHERE first_order_state IS NULL
UNION ALL
SELECT 'first_order_retention', 'customer_unique_id', NULL
FROM first_order_retention
WHERE customer_unique_id IS NULL
