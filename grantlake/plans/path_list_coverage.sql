-- How far the files of each topic list got in the lake, and how many its opposite list names too.
WITH lines AS (
    SELECT list_name, nullif(string_split(path, '/')[2], '') AS filename,
        CASE WHEN ends_with(list_name, '.positive.txt') THEN left(list_name, -13) || '.negative.txt'
            WHEN ends_with(list_name, '.negative.txt') THEN left(list_name, -13) || '.positive.txt' END AS opposite
    FROM path_lists
),
traced AS (
    SELECT *,
        filename IN (SELECT filename FROM qualified_data) AS in_silver,
        filename IN (SELECT filename FROM raw_data) AS in_bronze,
        EXISTS (
            FROM lines AS other WHERE other.list_name = lines.opposite AND other.filename = lines.filename
        ) AS is_conflict
    FROM lines
)
SELECT list_name, count(*) AS n_lines, count(DISTINCT filename) AS n_files,
    count(DISTINCT filename) FILTER (in_silver) AS n_in_silver,
    count(DISTINCT filename) FILTER (in_bronze AND NOT in_silver) AS n_bronze_only,
    count(DISTINCT filename) FILTER (NOT in_bronze AND NOT in_silver) AS n_missing,
    count(DISTINCT filename) FILTER (is_conflict) AS n_conflicts
FROM traced
GROUP BY ALL
