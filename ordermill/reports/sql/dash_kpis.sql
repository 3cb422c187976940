SELECT (SELECT ifnull(sum(round(100 * total_revenue)), 0) / 100 FROM mart_monthly_revenue) AS total_gmv,
       count(*) AS total_orders,
       (SELECT round(avg(round(100 * avg_order_value))) / 100 FROM mart_monthly_revenue) AS order_value_by_month,
       (SELECT round(avg(round(100 * on_time_pct))) / 100 FROM mart_monthly_revenue) AS on_time_pct_by_month,
       (SELECT round(avg(round(100 * avg_review_score))) / 100 FROM mart_monthly_revenue) AS review_score_by_month,
       round(avg(round(100 * order_revenue))) / 100 AS order_value_by_order,
       round(10000 * sum(is_on_time::INT) / count(is_on_time)) / 100 AS on_time_pct_by_order,
       round(avg(round(100 * avg_review_score))) / 100 AS review_score_by_order
FROM mart_order_performance LEFT JOIN revenue_per_order USING (order_id)
