SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(price) DESC, product_id))::INT AS revenue_rank,
       product_id, sum(price)::DOUBLE AS revenue, count(*) AS items_sold,
       100 * sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (PARTITION BY category), 0) AS category_share_pct
FROM categorised_items
WHERE price IS NOT NULL AND category IS NOT NULL
GROUP BY category, product_id
QUALIFY revenue_rank <= 10
