SELECT seller_id, count(*) AS shipments, count(*) FILTER (hours_over > 0) AS missed_shipments,
       100 * avg((hours_over > 0)::INT) AS missed_pct,
       avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over,
       count(*) FILTER (hours_over > 0 AND NOT is_on_time) AS missed_and_late
FROM (SELECT *, date_diff('second', deadline, delivered_carrier_at) / 3600 AS hours_over FROM seller_shipments)
WHERE hours_over IS NOT NULL
GROUP BY ALL
