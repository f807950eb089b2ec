-- uses: project_columns
SELECT
    order_id, order_item_id, product_id, price, coalesce(english_category, source_category, 'uncategorized') AS category
FROM raw_order_items
LEFT JOIN project_columns USING (product_id)
