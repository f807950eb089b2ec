SELECT product_id, product_category_name AS source_category, product_category_name_english AS english_category
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
