SELECT order_id, bill::DOUBLE AS billed, payment::DOUBLE AS paid, (payment - bill)::DOUBLE AS difference,
       CASE WHEN bill IS NULL THEN 'no_items'
            WHEN payment IS NULL THEN 'no_payment'
            ELSE ['underpaid', 'matched', 'overpaid'][2 + sign(payment - bill)]
       END AS verdict
FROM (SELECT order_id, sum(ifnull(price, 0)::DECIMAL(18, 2) + ifnull(freight_value, 0)::DECIMAL(18, 2)) AS bill
      FROM stg_order_items GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(ifnull(payment_value, 0)::DECIMAL(18, 2)) AS payment
           FROM stg_order_payments GROUP BY ALL) USING (order_id)
