SELECT delivery_status, count(*) AS order_count FROM mart_order_performance GROUP BY ALL
