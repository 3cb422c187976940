SELECT (row_number() OVER (ORDER BY total_revenue DESC, category))::INT AS revenue_rank, category, total_revenue
FROM mart_product_performance
ORDER BY revenue_rank
