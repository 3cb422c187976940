SELECT * FROM raw_product_category_translation WHERE COLUMNS(*) IS NOT NULL
