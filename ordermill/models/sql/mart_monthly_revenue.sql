-- Means are taken of whole hundredths or tenths, where a tie is exact and rounds away from zero.
SELECT order_month,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(cents)) / 100 AS avg_order_value,
       round(10 * sum(actual_delivery_days) / count(actual_delivery_days)) / 10 AS avg_delivery_days,
       round(sum(score) / count(score)) / 100 AS avg_review_score,
       round(10000 * sum(is_on_time::INT) / count(is_on_time)) / 100 AS on_time_pct
FROM (SELECT *, round(100 * order_revenue) AS cents, round(100 * avg_review_score) AS score
      FROM mart_order_performance LEFT JOIN revenue_per_order USING (order_id))
GROUP BY order_month
HAVING order_month IS NOT NULL AND sum(cents) > 0
ORDER BY order_month
