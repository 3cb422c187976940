SELECT *, if(content_count > 1, 'conflicting', 'copy') AS kind
FROM (SELECT 'stg_order_items' AS relation, order_id, order_item_id AS position, count(*) AS row_count,
             count(DISTINCT (product_id, seller_id, shipping_limit_at, price, freight_value)) AS content_count
      FROM stg_order_items GROUP BY ALL
      UNION ALL
      SELECT 'stg_order_payments', order_id, payment_sequential, count(*),
             count(DISTINCT (payment_type, payment_installments, payment_value))
      FROM stg_order_payments GROUP BY ALL)
WHERE position IS NOT NULL AND row_count > 1
