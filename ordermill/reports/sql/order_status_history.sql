WITH versions AS (
    SELECT order_id, order_status, NULL AS exported_at, NULL AS update_id FROM stg_orders
    UNION
    SELECT order_id, order_status, exported_at, update_id FROM raw_order_updates WHERE order_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER history AS place,
           place = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER history AS opens
    FROM versions
    WINDOW history AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST, update_id)
), spells AS (
    SELECT order_id, spell_no, order_status, min(exported_at) FILTER (opens) AS valid_from, count(*) AS version_count
    FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY order_id ORDER BY place))::INT AS spell_no FROM marked)
    GROUP BY ALL
)
SELECT order_id, spell_no, order_status, valid_from, lead(valid_from) OVER later AS valid_to,
       lead(spell_no) OVER later IS NULL AS is_current, version_count
FROM spells
WINDOW later AS (PARTITION BY order_id ORDER BY spell_no)
