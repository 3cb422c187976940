SELECT customer_unique_id, min(order_purchase_at) AS first_purchase_at, max(order_purchase_at) AS last_purchase_at,
       count(DISTINCT order_id) AS total_orders, ifnull(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       (max(max(order_purchase_at)) OVER ())::DATE - max(order_purchase_at)::DATE AS recency_days,
       last(customer_state ORDER BY order_purchase_at, order_id) AS last_state
FROM distinct_orders LEFT JOIN stg_order_items USING (order_id)
WHERE order_purchase_at IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
