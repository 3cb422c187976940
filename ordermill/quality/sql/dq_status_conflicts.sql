SELECT order_id, order_status,
       CASE WHEN order_status IS NULL THEN 'no_status'
            WHEN order_status NOT IN (SELECT status FROM delivery_labels) THEN 'unlisted_status'
            WHEN order_status <> 'delivered' THEN if(delivered_customer_at IS NULL, NULL, 'arrived_but_not_delivered')
            WHEN delivered_customer_at IS NULL THEN 'no_delivery_time'
            WHEN estimated_delivery_at IS NULL THEN 'no_estimate'
       END AS conflict
FROM (SELECT DISTINCT * FROM stg_orders)
WHERE conflict IS NOT NULL
