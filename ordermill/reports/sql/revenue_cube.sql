SELECT grouping(order_month, customer_state, category)::INT AS level, order_month, customer_state, category,
       count(DISTINCT order_id) AS total_orders, count(*) AS item_count, ifnull(sum(price), 0)::DOUBLE AS revenue
FROM categorised_items JOIN distinct_orders USING (order_id)
WHERE order_purchase_at IS NOT NULL
GROUP BY CUBE (order_month, customer_state, category)
HAVING count(*) > 0
