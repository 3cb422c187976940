SELECT category, count(*) AS total_orders, avg(order_value) AS avg_order_value,
       avg(avg_review_score) AS avg_review_score, 100 * avg(is_on_time::INT) AS on_time_pct
FROM (SELECT category, order_id, sum(price) AS order_value FROM categorised_items GROUP BY ALL)
LEFT JOIN distinct_orders USING (order_id)
WHERE category IS NOT NULL
GROUP BY ALL
