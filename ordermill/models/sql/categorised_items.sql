-- Each item row once, with its category and exact amounts.
SELECT order_id, product_id, seller_id, category,
       price::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value
FROM stg_order_items
LEFT JOIN (SELECT DISTINCT product_id, ifnull(product_category_name_english, product_category_name) AS category
           FROM stg_products LEFT JOIN stg_product_categories USING (product_category_name)) USING (product_id)
