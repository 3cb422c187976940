SELECT delivery_status, if(delivery_status = 'Late', floor(days_late / 7)::BIGINT, NULL) AS weeks_late,
       count(*) AS order_count, count(avg_review_score) AS reviewed_orders,
       avg(avg_review_score) AS mean_score, 100 * avg((avg_review_score <= 2)::INT) AS low_score_pct
FROM (SELECT DISTINCT * FROM mart_order_performance)
GROUP BY ALL
