SELECT target_table, column_name, count(cell) AS filled_values,
       count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]{0,17})')) AS integer_values,
       count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]{0,17})\.[0-9]+')) AS decimal_values,
       count(try_cast(cell AS TIMESTAMP))
           FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) AS time_values,
       CASE filled_values
           WHEN 0 THEN 'string'
           WHEN integer_values THEN 'bigint'
           WHEN integer_values + decimal_values THEN 'double'
           WHEN time_values THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM (SELECT target_table, unnest(header) AS column_name, unnest(if(record_no > 0, fields, NULL)) AS cell
      FROM received_records WHERE len(fields) = len(header))
WHERE target_table IS NOT NULL AND column_name IS NOT NULL
GROUP BY target_table, column_name
