SELECT order_id, sum(price::DECIMAL(18, 2))::DOUBLE AS order_revenue FROM int_order_financials GROUP BY ALL
