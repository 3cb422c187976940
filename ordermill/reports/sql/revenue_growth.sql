SELECT now.order_month, now.total_revenue,
       100 * (now.total_revenue - month_ago.total_revenue) / month_ago.total_revenue AS month_change_pct,
       100 * (now.total_revenue - year_ago.total_revenue) / year_ago.total_revenue AS year_change_pct,
       sum(round(100 * now.total_revenue)) OVER (ORDER BY now.order_month) / 100 AS running_revenue
FROM mart_monthly_revenue now
LEFT JOIN mart_monthly_revenue month_ago ON month_ago.order_month = now.order_month - INTERVAL 1 MONTH
LEFT JOIN mart_monthly_revenue year_ago ON year_ago.order_month = now.order_month - INTERVAL 1 YEAR
