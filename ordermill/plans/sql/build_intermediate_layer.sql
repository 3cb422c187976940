SELECT relation, base_rows, row_count, row_count - base_rows AS added_rows, orders_seen AS distinct_orders
FROM (SELECT 'int_orders_enriched' AS relation, (SELECT count(*) FROM stg_orders) AS base_rows,
             count(*) AS row_count, count(DISTINCT order_id) AS orders_seen
      FROM int_orders_enriched
      UNION ALL
      SELECT 'int_order_financials', (SELECT count(*) FROM stg_order_items), count(*), count(DISTINCT order_id)
      FROM int_order_financials)
