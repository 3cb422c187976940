SELECT order_month, stage, count(*) AS order_count, avg(took) AS avg_seconds,
       list_sort(list(took))[(50 * count(*) + 99) // 100] AS p50_seconds,
       list_sort(list(took))[(90 * count(*) + 99) // 100] AS p90_seconds,
       list_sort(list(took))[(99 * count(*) + 99) // 100] AS p99_seconds
FROM (SELECT order_month,
             unnest(['approval', 'handling', 'transit']) AS stage,
             unnest([date_diff('second', order_purchase_at, order_approved_at),
                     date_diff('second', order_approved_at, delivered_carrier_at),
                     date_diff('second', delivered_carrier_at, delivered_customer_at)]) AS took
      FROM distinct_orders)
WHERE order_month IS NOT NULL AND took >= 0
GROUP BY ALL
