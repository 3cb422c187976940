WITH picked AS (
    SELECT *, ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'] AS wanted,
           [fields[list_position(header, name)] FOR name IN wanted] AS cells
    FROM received_records
    WHERE target_table = 'raw_order_payments' AND record_no > 0
), judged AS (
    SELECT *,
           CASE WHEN NOT list_has_all(header, wanted) THEN 'bad_header'
                WHEN len(fields) <> len(header) THEN 'bad_field_count'
                WHEN cells[1] IS NULL THEN 'missing_order_id'
                WHEN len([cell FOR cell IN [cells[2], cells[4]]
                          IF cell IS NOT NULL AND try_cast(regexp_extract(cell, '^-?[0-9]+$') AS INT) IS NULL]) > 0
                  OR NOT regexp_full_match(cells[5], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
                ELSE 'loaded'
           END AS outcome,
           if(outcome = 'loaded', cells, NULL) AS kept
    FROM picked
)
SELECT file_id, record_no, outcome, kept[1] AS order_id, kept[2]::INT AS payment_sequential, kept[3] AS payment_type,
       kept[4]::INT AS payment_installments, kept[5]::DOUBLE AS payment_value
FROM judged
