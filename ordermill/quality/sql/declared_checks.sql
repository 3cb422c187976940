WITH checked(relation, key_column, other_columns) AS (VALUES
    ('stg_orders', 'order_id', ['customer_id', 'order_purchase_at', 'order_status']),
    ('stg_order_items', NULL, ['order_id', 'product_id', 'seller_id', 'price']),
    ('stg_order_payments', NULL, ['order_id', 'payment_value', 'payment_type']),
    ('stg_order_reviews', NULL, ['review_id', 'order_id', 'review_score']),
    ('stg_customers', 'customer_id', ['customer_unique_id', 'customer_state']),
    ('stg_sellers', 'seller_id', ['seller_state']),
    ('stg_products', 'product_id', []),
    ('stg_product_categories', 'product_category_name', ['product_category_name_english']),
    ('int_orders_enriched', 'order_id', ['customer_unique_id', 'order_status']),
    ('int_order_financials', NULL, ['order_id', 'order_item_id', 'seller_id', 'price']),
    ('mart_order_performance', 'order_id', ['order_status', 'delivery_status']),
    ('mart_seller_performance', 'seller_id', ['total_revenue', 'total_orders']),
    ('mart_product_performance', 'category', ['total_revenue']),
    ('mart_payment_analysis', NULL, ['payment_type']),
    ('mart_monthly_revenue', 'order_month', ['total_revenue'])
)
SELECT *
FROM (SELECT relation, unnest([key_column] || other_columns) AS column_name, 'not_null' AS check_name,
             NULL::VARCHAR[] AS accepted
      FROM checked
      UNION ALL
      SELECT relation, key_column, 'unique', NULL FROM checked
      UNION ALL
      VALUES ('stg_orders', 'order_status', 'accepted_values',
              ['created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled']),
             ('stg_order_payments', 'payment_type', 'accepted_values',
              ['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined']),
             ('stg_order_reviews', 'review_score', 'accepted_values', ['1', '2', '3', '4', '5']),
             ('mart_order_performance', 'delivery_status', 'accepted_values',
              ['On Time', 'Late', 'Cancelled', 'In Progress', 'Unknown']))
WHERE column_name IS NOT NULL
