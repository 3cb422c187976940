SELECT *, count(*) AS row_count
FROM (SELECT 'stg_orders' AS relation, 'customer_id' AS column_name, customer_id AS missing_value
      FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
      UNION ALL SELECT 'stg_order_items', 'order_id', order_id
      FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
      UNION ALL SELECT 'stg_order_payments', 'order_id', order_id
      FROM stg_order_payments ANTI JOIN stg_orders USING (order_id)
      UNION ALL SELECT 'stg_order_reviews', 'order_id', order_id
      FROM stg_order_reviews ANTI JOIN stg_orders USING (order_id)
      UNION ALL SELECT 'stg_order_items', 'product_id', product_id
      FROM stg_order_items ANTI JOIN stg_products USING (product_id)
      UNION ALL SELECT 'stg_order_items', 'seller_id', seller_id
      FROM stg_order_items ANTI JOIN stg_sellers USING (seller_id)
      UNION ALL SELECT 'stg_products', 'product_category_name', product_category_name
      FROM stg_products ANTI JOIN stg_product_categories USING (product_category_name))
WHERE missing_value IS NOT NULL
GROUP BY ALL
