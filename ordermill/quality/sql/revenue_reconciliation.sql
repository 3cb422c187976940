WITH amounts(relation, excluded, reported) AS (
    SELECT 'mart_monthly_revenue',
           (SELECT sum(price) FROM categorised_items
            ANTI JOIN (FROM distinct_orders SEMI JOIN mart_monthly_revenue USING (order_month)) USING (order_id)),
           sum(total_revenue::DECIMAL(18, 2))
    FROM mart_monthly_revenue
    UNION ALL
    SELECT 'mart_seller_performance', 0, sum(total_revenue::DECIMAL(18, 2)) FROM mart_seller_performance
    UNION ALL
    SELECT 'mart_product_performance', (SELECT sum(price) FROM categorised_items WHERE category IS NULL),
           sum(total_revenue::DECIMAL(18, 2))
    FROM mart_product_performance
)
SELECT relation, staged::DOUBLE AS staged_revenue, ifnull(excluded, 0)::DOUBLE AS excluded_revenue,
       (ifnull(reported, 0) + ifnull(excluded, 0) - staged)::DOUBLE AS inflated_revenue,
       ifnull(reported, 0)::DOUBLE AS mart_revenue
FROM (SELECT *, (SELECT ifnull(sum(price), 0) FROM categorised_items) AS staged FROM amounts)
