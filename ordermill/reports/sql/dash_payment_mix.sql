SELECT payment_type, order_count, cents / 100 AS total_value,
       100 * cents / nullif(sum(cents) OVER (), 0) AS value_share_pct
FROM (SELECT payment_type, sum(order_count)::BIGINT AS order_count, sum(round(100 * total_value)) AS cents
      FROM mart_payment_analysis GROUP BY ALL)
