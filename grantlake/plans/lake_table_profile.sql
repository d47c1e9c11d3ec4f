-- The shape of bronze and silver, with each column's nulls, blanks and distinct values.
WITH columns(database_name, table_name, n_columns, column_name, is_string) AS (VALUES
    ('l_bronze', 'raw_data', 3, 'file_path', true),
    ('l_bronze', 'raw_data', 3, 'filename', true),
    ('l_bronze', 'raw_data', 3, 'xml_value', true),
    ('l_silver', 'qualified_data', 5, 'filename', true),
    ('l_silver', 'qualified_data', 5, 'file_path', true),
    ('l_silver', 'qualified_data', 5, 'title', true),
    ('l_silver', 'qualified_data', 5, 'abstract', false),
    ('l_silver', 'qualified_data', 5, 'publication_year', false)
),
cells AS (
    SELECT 'raw_data' AS table_name, column_name, cell, true AS is_there
    FROM raw_data UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'qualified_data', column_name, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM qualified_data)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT database_name, table_name, column_name, count(is_there) AS n_rows, n_columns,
    count(is_there) - count(cell) AS n_null,
    IF(is_string, count(*) FILTER (cell = ''), NULL) AS n_empty,
    IF(is_string, count(DISTINCT cell), NULL) AS n_distinct,
    IF(is_string, max(length(cell)), NULL)::INT AS max_chars
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY database_name, table_name, column_name, n_columns, is_string
