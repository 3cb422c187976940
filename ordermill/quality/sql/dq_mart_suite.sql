SELECT 'min_rows' AS check_name, 'mart_order_performance' AS relation, count(*) AS observed, count(*) > 90000 AS passed
FROM mart_order_performance
UNION ALL SELECT 'min_rows', 'mart_seller_performance', count(*), count(*) > 2500 FROM mart_seller_performance
UNION ALL SELECT 'min_rows', 'mart_product_performance', count(*), count(*) >= 60 FROM mart_product_performance
UNION ALL SELECT 'min_rows', 'mart_monthly_revenue', count(*), count(*) >= 20 FROM mart_monthly_revenue
UNION ALL SELECT *, faults = 0 FROM (
    SELECT 'delivery_status_accepted', 'mart_order_performance', count(*) AS faults FROM mart_order_performance
    WHERE delivery_status <> 'Unknown' AND delivery_status NOT IN (SELECT label FROM delivery_labels)
    UNION ALL SELECT 'revenue_not_null', 'mart_seller_performance', count(*) - count(total_revenue)
    FROM mart_seller_performance
    UNION ALL SELECT 'revenue_positive', 'mart_seller_performance', count(*) FILTER (total_revenue <= 0)
    FROM mart_seller_performance
    UNION ALL SELECT 'revenue_positive', 'mart_monthly_revenue', count(*) FILTER (total_revenue <= 0)
    FROM mart_monthly_revenue
    UNION ALL SELECT 'category_unique', 'mart_product_performance', count(*) - count(DISTINCT category)
    FROM mart_product_performance
    UNION ALL SELECT 'months_chronological', 'mart_monthly_revenue', count(*)
    FROM (SELECT 1 FROM mart_monthly_revenue QUALIFY order_month <= lag(order_month) OVER (ORDER BY order_month))
    UNION ALL SELECT 'payment_types_present', 'mart_payment_analysis', count(*)
    FROM (SELECT unnest(['credit_card', 'boleto', 'voucher', 'debit_card'])
          EXCEPT SELECT payment_type FROM mart_payment_analysis)
)
