SELECT seller_state, customer_state, count(*) AS total_orders, ifnull(sum(freight), 0)::DOUBLE AS total_freight,
       avg(actual_delivery_days) AS avg_delivery_days,
       list_sort(list(actual_delivery_days))[(90 * count(actual_delivery_days) + 99) // 100] AS p90_delivery_days,
       100 * avg(is_on_time::INT) AS on_time_pct
FROM (SELECT order_id, seller_state, sum(freight_value::DECIMAL(18, 2)) AS freight
      FROM stg_order_items LEFT JOIN (SELECT DISTINCT * FROM stg_sellers) USING (seller_id)
      GROUP BY ALL)
JOIN distinct_orders USING (order_id)
GROUP BY ALL
