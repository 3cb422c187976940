-- Each pair of a seller and a known order once.
SELECT *
FROM (SELECT seller_id, order_id, min(shipping_limit_at) AS deadline
      FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY ALL)
JOIN distinct_orders USING (order_id)
