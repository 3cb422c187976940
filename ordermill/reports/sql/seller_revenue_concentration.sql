SELECT seller_id, row_number() OVER ranking AS revenue_rank, total_revenue,
       100 * total_revenue / sum(total_revenue) OVER () AS share_pct,
       100 * sum(total_revenue) OVER ranking / sum(total_revenue) OVER () AS cumulative_pct,
       100 * row_number() OVER ranking / count(*) OVER () AS seller_pct
FROM mart_seller_performance
WHERE seller_id IS NOT NULL AND total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, seller_id)
