WITH visits AS (
    SELECT DISTINCT customer_unique_id, order_month,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM distinct_orders
    WHERE order_month IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(*) AS active_customers, cohort_size, 100 * count(*) / cohort_size AS retention_pct
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY ALL)
     USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
