SELECT relation, column_name, check_name, cell AS failing_value, row_count
FROM declared_checks
JOIN (SELECT *, count(*) AS row_count FROM (FROM view_cells UNION ALL FROM mart_cells) GROUP BY ALL)
     USING (relation, column_name)
WHERE CASE check_name
          WHEN 'not_null' THEN cell IS NULL
          WHEN 'unique' THEN cell IS NOT NULL AND row_count > 1
          ELSE NOT list_contains(accepted, cell)
      END
