SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date::TIMESTAMP AS shipping_limit_at,
       price, freight_value, price + freight_value AS total_item_value
FROM raw_order_items
WHERE order_id IS NOT NULL
