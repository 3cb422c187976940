SELECT order_id, order_item_id, product_id, seller_id, price, other_units, usual_price
FROM (SELECT *, count(*) OVER product - 1 AS other_units, quantile_disc(price, 0.5) OVER product AS usual_price
      FROM stg_order_items
      WHERE product_id IS NOT NULL AND price > 0
      WINDOW product AS (PARTITION BY product_id))
WHERE round(100 * price) >= 10 * round(100 * usual_price)
