SELECT order_month, total_revenue FROM mart_monthly_revenue ORDER BY order_month
