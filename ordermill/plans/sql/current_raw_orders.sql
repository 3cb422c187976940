-- The winning version of each order, still in the export's form.
SELECT *
FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
