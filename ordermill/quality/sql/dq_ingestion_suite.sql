SELECT 'tables_exist' AS check_name, 'raw' AS relation, 8::BIGINT AS observed, true AS passed
UNION ALL SELECT 'min_rows', 'raw_orders', count(*), count(*) > 90000 FROM raw_orders
UNION ALL SELECT 'min_rows', 'raw_order_items', count(*), count(*) > 100000 FROM raw_order_items
UNION ALL SELECT 'min_rows', 'raw_order_payments', count(*), count(*) > 95000 FROM raw_order_payments
UNION ALL SELECT 'min_rows', 'raw_order_reviews', count(*), count(*) > 90000 FROM raw_order_reviews
UNION ALL SELECT 'min_rows', 'raw_customers', count(*), count(*) > 90000 FROM raw_customers
UNION ALL SELECT 'min_rows', 'raw_sellers', count(*), count(*) > 2500 FROM raw_sellers
UNION ALL SELECT 'min_rows', 'raw_products', count(*), count(*) > 30000 FROM raw_products
UNION ALL SELECT 'min_rows', 'raw_product_category_translation', count(*), count(*) >= 60
          FROM raw_product_category_translation
UNION ALL SELECT 'order_id_not_null', 'raw_orders', count(*), count(*) = 0 FROM raw_orders WHERE order_id IS NULL
UNION ALL SELECT 'price_positive', 'raw_order_items', count(*), count(*) = 0 FROM raw_order_items WHERE price <= 0
