-- The records of each received file, the header being number 0, as lists of field values.
WITH cut AS (
    SELECT file_id, target_table,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+\n?') AS pieces,
           [regexp_replace(piece, '\r?\n$', '') FOR piece IN pieces IF piece <> e'\r\n'] AS records
    FROM export_files
), parsed AS (
    SELECT file_id, target_table, record_no,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM cut)
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM parsed
