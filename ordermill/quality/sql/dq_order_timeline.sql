WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['order_purchase_at', 'order_approved_at', 'delivered_carrier_at', 'delivered_customer_at']) AS step,
           unnest([order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at]) AS moment
    FROM (SELECT DISTINCT * FROM stg_orders)
)
SELECT order_id, early.step AS first_step, late.step AS second_step,
       date_diff('second', late.moment, early.moment) AS seconds_reversed
FROM steps early JOIN steps late USING (order_id)
WHERE early.place < late.place AND late.moment < early.moment
