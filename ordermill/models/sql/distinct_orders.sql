-- Each order once, with its customer, score and delivery measures.
SELECT DISTINCT *, date_trunc('month', order_purchase_at)::TIMESTAMP AS order_month FROM int_orders_enriched
