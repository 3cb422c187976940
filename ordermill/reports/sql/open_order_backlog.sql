WITH taken AS (
    SELECT * FROM distinct_orders
    WHERE order_purchase_at IS NOT NULL AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(order_purchase_at)::DATE, max(order_purchase_at)::DATE, INTERVAL 1 DAY))::DATE
           AS backlog_date
    FROM taken
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (estimated_delivery_at::DATE < backlog_date) AS overdue_orders
FROM calendar JOIN taken
  ON order_purchase_at::DATE <= backlog_date AND ifnull(delivered_customer_at::DATE, 'infinity') > backlog_date
GROUP BY ALL
