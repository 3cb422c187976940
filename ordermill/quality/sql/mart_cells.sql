-- Every cell of the five marts as text.
SELECT 'mart_monthly_revenue' AS relation, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_monthly_revenue) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_order_performance', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_order_performance) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_seller_performance', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_seller_performance) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_product_performance', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_product_performance) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'mart_payment_analysis', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_payment_analysis) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
