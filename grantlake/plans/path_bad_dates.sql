-- The lines of the topic lists without a readable month, with the reason.
WITH pieces AS (SELECT *, string_split(path, '/')[2] AS file_name FROM path_lists)
SELECT list_name, path,
    CASE WHEN path = '' THEN 'blank'
        WHEN file_name IS NULL THEN 'no_folder'
        WHEN length(file_name) < 8 THEN 'too_short'
        WHEN NOT regexp_full_match(file_name[3:8], '[0-9]{6}') THEN 'not_digits'
        WHEN file_name[3:6] = '0000' OR file_name[7:8] NOT BETWEEN '01' AND '12' THEN 'bad_month' END AS reason,
    count(*) AS n_lines
FROM pieces
WHERE reason IS NOT NULL
GROUP BY ALL
