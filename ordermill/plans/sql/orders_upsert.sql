SELECT *
FROM (SELECT order_id, customer_id, order_status, COLUMNS('^order_.*_(timestamp|at|date)$')::TIMESTAMP,
             update_id, exported_at
      FROM current_raw_orders)
     AS staged(order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at,
               delivered_customer_at, estimated_delivery_at)
