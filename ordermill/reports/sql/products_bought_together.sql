WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM stg_order_items WHERE product_id IS NOT NULL GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.holders AS orders_a, b.holders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.holders * b.holders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 2
