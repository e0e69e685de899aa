WITH cells AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_visit_action)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_info)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_info)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'user_visit_action' AS table_name, * FROM (DESCRIBE user_visit_action)
    UNION ALL
    SELECT 'user_info', * FROM (DESCRIBE user_info)
    UNION ALL
    SELECT 'product_info', * FROM (DESCRIBE product_info)
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
