WITH headers AS (
    SELECT file_id, target_table, expected,
           [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> ''][1]
           AS first_line,
           [regexp_replace(name, '^"(.*)"$', '\1') FOR name IN string_split(first_line, ',')] AS found,
           [name FOR name IN expected IF NOT list_contains(found, name)] AS lacking,
           [name FOR name IN list_distinct(found) IF NOT list_contains(expected, name)] AS surplus
    FROM export_files
    LEFT JOIN (SELECT table_name AS target_table, list(column_name ORDER BY ordinal_position) AS expected
               FROM information_schema.columns
               WHERE table_name LIKE 'raw%' AND table_name <> 'raw_order_updates'
               GROUP BY ALL) USING (target_table)
)
SELECT file_id, target_table,
       CASE WHEN expected IS NULL THEN 'unknown_table'
            WHEN found IS NULL THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN len(surplus) > 0 THEN 'extra_columns'
            WHEN found <> expected THEN 'reordered'
            ELSE 'ok'
       END AS verdict,
       list_aggregate(list_sort(lacking), 'string_agg', ',') AS missing_names,
       list_aggregate(list_sort(surplus), 'string_agg', ',') AS extra_names
FROM headers
