-- Every cell of the staging and intermediate views as text.
SELECT 'stg_orders' AS relation, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_order_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_order_payments', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_payments) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_order_reviews', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_reviews) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_customers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_sellers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_product_categories', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_product_categories) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'int_orders_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM int_orders_enriched) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'int_order_financials', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM int_order_financials) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
