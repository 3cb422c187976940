SELECT seller_id, seller_state, seller_city,
       count(*) AS total_orders,
       sum(items_in_order)::BIGINT AS total_items_sold,
       sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(cents)) / 100 AS avg_order_revenue,
       sum(round(100 * order_freight)) / 100 AS total_freight,
       round(sum(score) / count(score)) / 100 AS avg_review_score,
       round(10000 * sum(is_on_time::INT) / count(is_on_time)) / 100 AS on_time_delivery_pct
FROM (SELECT *, round(100 * order_revenue) AS cents, round(100 * avg_review_score) AS score FROM seller_order_rollup)
GROUP BY ALL
