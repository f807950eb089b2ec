-- The files of a complete delivery.
SELECT table_name, table_name || '.csv' AS file_name
FROM unnest([
    'customers', 'geolocation', 'order_items', 'order_payments', 'order_reviews', 'orders', 'products', 'sellers',
    'category_translation'
]) AS names(table_name)
