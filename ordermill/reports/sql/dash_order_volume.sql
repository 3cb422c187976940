SELECT order_month, total_orders FROM mart_monthly_revenue ORDER BY order_month
