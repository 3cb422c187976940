SELECT (SELECT count(*) FROM mart_order_performance) AS total_orders,
       (SELECT ifnull(sum(round(100 * total_revenue)), 0) / 100 FROM mart_monthly_revenue) AS total_gmv,
       (SELECT count(*) FROM mart_seller_performance) AS total_sellers,
       (SELECT count(*) FROM mart_product_performance) AS total_categories
