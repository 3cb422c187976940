SELECT seller_id, seller_state, seller_city, order_id,
       sum(price::DECIMAL(18, 2))::DOUBLE AS order_revenue,
       sum(freight_value::DECIMAL(18, 2))::DOUBLE AS order_freight,
       count(order_item_id) AS items_in_order,
       avg_review_score, is_on_time
FROM int_order_financials LEFT JOIN int_orders_enriched USING (order_id)
GROUP BY ALL
