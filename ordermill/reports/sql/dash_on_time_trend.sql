SELECT order_month, on_time_pct FROM mart_monthly_revenue ORDER BY order_month
