SELECT category,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS unique_products,
       count(order_item_id) AS total_items_sold,
       sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(cents)) / 100 AS avg_item_price,
       sum(freight_cents) / 100 AS total_freight,
       round(sum(freight_cents) / count(freight_cents)) / 100 AS avg_freight,
       round(10000 * sum(freight_cents) / nullif(sum(cents), 0)) / 100 AS freight_to_revenue_pct
FROM (SELECT *, product_category_english AS category,
             round(100 * price) AS cents, round(100 * freight_value) AS freight_cents
      FROM int_order_financials)
WHERE category IS NOT NULL
GROUP BY category
ORDER BY total_revenue DESC, category
