SELECT order_id,
       sum(payment_value::DECIMAL(18, 2))::DOUBLE AS total_payment_value,
       max(payment_installments) AS max_installments,
       count(DISTINCT payment_type) AS payment_types_count
FROM stg_order_payments
GROUP BY ALL
