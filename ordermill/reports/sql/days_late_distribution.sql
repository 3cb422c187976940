SELECT days_late, count(*) AS order_count, count(*) FILTER (NOT is_on_time) AS late_orders,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       100 * sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_pct
FROM distinct_orders
WHERE days_late IS NOT NULL
GROUP BY days_late
