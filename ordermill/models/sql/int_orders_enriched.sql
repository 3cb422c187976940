SELECT order_id, customer_id, customer_unique_id, customer_state, customer_city,
       placed.* EXCLUDE (order_id, customer_id),
       (SELECT round(100 * sum(review_score) / count(review_score)) / 100
        FROM stg_order_reviews WHERE order_id = placed.order_id) AS avg_review_score,
       delivered_customer_at::DATE - order_purchase_at::DATE AS actual_delivery_days,
       estimated_delivery_at::DATE - order_purchase_at::DATE AS estimated_delivery_days,
       delivered_customer_at <= estimated_delivery_at AS is_on_time,
       delivered_customer_at::DATE - estimated_delivery_at::DATE AS days_late
FROM stg_orders placed LEFT JOIN stg_customers USING (customer_id)
