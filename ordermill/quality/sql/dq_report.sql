SELECT relation, column_name, check_name,
       if(check_name = 'not_null', ifnull(sum(row_count), 0), count(row_count))::BIGINT AS failures,
       count(row_count) = 0 AS passed
FROM declared_checks LEFT JOIN dq_failing_values USING (relation, column_name, check_name)
GROUP BY relation, column_name, check_name
