SELECT *, source_rows - row_count AS dropped_rows
FROM (VALUES
    ('stg_orders', 'raw_orders',
     (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM stg_orders)),
    ('stg_order_items', 'raw_order_items',
     (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM stg_order_items)),
    ('stg_order_payments', 'raw_order_payments',
     (SELECT count(*) FROM raw_order_payments), (SELECT count(*) FROM stg_order_payments)),
    ('stg_order_reviews', 'raw_order_reviews',
     (SELECT count(*) FROM raw_order_reviews), (SELECT count(*) FROM stg_order_reviews)),
    ('stg_customers', 'raw_customers',
     (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM stg_customers)),
    ('stg_sellers', 'raw_sellers',
     (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM stg_sellers)),
    ('stg_products', 'raw_products',
     (SELECT count(*) FROM raw_products), (SELECT count(*) FROM stg_products)),
    ('stg_product_categories', 'raw_product_category_translation',
     (SELECT count(*) FROM raw_product_category_translation), (SELECT count(*) FROM stg_product_categories))
) AS counts(relation, source_table, source_rows, row_count)
