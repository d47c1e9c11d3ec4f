-- The lines of the topic lists per month, and per month and region.
WITH pieces AS (
    SELECT *, string_split(path, '/')[1] AS folder_name, string_split(path, '/')[2] AS file_name FROM path_lists
),
lines AS (
    SELECT *, left(file_name, 2) AS region,
        CASE WHEN regexp_full_match(file_name[3:8], '[0-9]{4}(0[1-9]|1[0-2])') AND file_name[3:6] <> '0000'
            THEN make_date(file_name[3:6]::INT, file_name[7:8]::INT, 1) END AS date
    FROM pieces
)
SELECT 'date' AS level, date, NULL::VARCHAR AS region, count(*) AS n FROM lines GROUP BY date
UNION ALL
SELECT 'date_region', date, region, count(*) FROM lines GROUP BY date, region
