WITH placed AS (
    SELECT *, date_trunc('week', order_purchase_at)::DATE AS week_start
    FROM distinct_orders WHERE order_purchase_at IS NOT NULL
), sold AS (
    SELECT * FROM placed JOIN categorised_items USING (order_id) WHERE price IS NOT NULL
), weeks AS (
    SELECT week_start, count(*) AS total_orders, 100 * avg(is_on_time::INT) AS on_time_pct,
           (SELECT ifnull(sum(price), 0)::DOUBLE FROM sold WHERE week_start = placed.week_start) AS gmv
    FROM placed GROUP BY week_start
)
SELECT now.week_start, now.total_orders, now.gmv,
       100 * (now.gmv - earlier.gmv) / nullif(earlier.gmv, 0) AS gmv_change_pct,
       now.on_time_pct,
       (SELECT category FROM sold WHERE week_start = now.week_start AND category IS NOT NULL
        GROUP BY category ORDER BY sum(price) DESC, category LIMIT 1) AS top_category,
       (SELECT seller_id FROM sold WHERE week_start = now.week_start AND seller_id IS NOT NULL
        GROUP BY seller_id ORDER BY sum(price) DESC, seller_id LIMIT 1) AS top_seller_id
FROM weeks now LEFT JOIN weeks earlier ON earlier.week_start = now.week_start - 7
