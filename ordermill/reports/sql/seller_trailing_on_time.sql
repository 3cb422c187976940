SELECT now.seller_id, now.order_id, now.order_purchase_at,
       count(past.is_on_time) AS prior_orders, 100 * avg(past.is_on_time::INT) AS prior_on_time_pct
FROM seller_shipments now
LEFT JOIN seller_shipments past
  ON past.seller_id = now.seller_id AND past.order_id <> now.order_id
 AND past.delivered_customer_at >= now.order_purchase_at - INTERVAL 90 DAY
 AND past.delivered_customer_at < now.order_purchase_at
WHERE now.order_purchase_at IS NOT NULL
GROUP BY ALL
