SELECT payment_type, payment_installments,
       count(DISTINCT order_id) AS order_count,
       sum(cents) / 100 AS total_value,
       round(sum(cents) / count(cents)) / 100 AS avg_value
FROM (SELECT *, round(100 * payment_value) AS cents FROM stg_order_payments)
GROUP BY ALL
ORDER BY ALL
