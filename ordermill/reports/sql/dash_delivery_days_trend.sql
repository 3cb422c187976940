SELECT order_month, avg_delivery_days FROM mart_monthly_revenue ORDER BY order_month
