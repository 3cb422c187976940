SELECT order_id, customer_unique_id, customer_state, order_status, order_purchase_at,
       date_trunc('month', order_purchase_at)::TIMESTAMP AS order_month,
       actual_delivery_days, estimated_delivery_days, is_on_time, days_late, avg_review_score,
       ifnull(label, 'Unknown') AS delivery_status
FROM int_orders_enriched
LEFT JOIN delivery_labels ON status = order_status AND (punctual IS NULL OR punctual = is_on_time)
