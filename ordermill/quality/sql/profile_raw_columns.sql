WITH cells(table_name, column_name, cell) AS (
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_product_category_translation', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_product_category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, data_type, if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS content,
           count(cells.table_name) AS holders
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name LIKE 'raw%' AND table_name <> 'raw_order_updates'
    GROUP BY ALL
)
SELECT table_name, column_name, sum(holders)::BIGINT AS row_count,
       ifnull(max(holders) FILTER (content IS NULL), 0) AS null_count,
       count(content) AS distinct_count,
       ifnull(max(holders) FILTER (content IS NOT NULL), 0) AS top_value_count,
       (max(length(content)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM counted
GROUP BY ALL
