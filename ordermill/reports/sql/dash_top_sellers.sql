SELECT (row_number() OVER (ORDER BY total_revenue DESC, seller_id))::INT AS revenue_rank, seller_id, total_revenue
FROM mart_seller_performance
QUALIFY revenue_rank <= 20
ORDER BY revenue_rank
