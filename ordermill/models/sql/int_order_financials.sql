SELECT order_id, order_item_id, product_id, seller_id, seller_state, seller_city, product_category_name,
       ifnull(product_category_name_english, product_category_name) AS product_category_english,
       price, freight_value, total_item_value, paid.* EXCLUDE (order_id)
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_product_categories USING (product_category_name)
LEFT JOIN stg_sellers USING (seller_id)
LEFT JOIN payments_per_order paid USING (order_id)
