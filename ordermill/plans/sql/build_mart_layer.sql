SELECT 'mart_monthly_revenue' AS relation, column_name, row_count, filled_rows
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM mart_monthly_revenue)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'mart_order_performance' AS relation, column_name, row_count, filled_rows
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM mart_order_performance)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'mart_seller_performance' AS relation, column_name, row_count, filled_rows
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM mart_seller_performance)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'mart_product_performance' AS relation, column_name, row_count, filled_rows
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM mart_product_performance)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'mart_payment_analysis' AS relation, column_name, row_count, filled_rows
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM mart_payment_analysis)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
