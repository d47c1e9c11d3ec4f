-- Each archive's record range against the rows that bronze has from it.
WITH listed AS (
    SELECT DISTINCT regexp_replace(path, '^dbfs:', '/dbfs') AS file_path, true AS is_listed
    FROM mount_listing
    WHERE ends_with(name, '.tgz')
),
loaded AS (SELECT *, filename = 'Error' AND xml_value IS NOT DISTINCT FROM '' AS is_error FROM raw_data),
counted AS (
    SELECT file_path, is_listed,
        count(*) FILTER (is_error) AS n_errors,
        count(*) FILTER (NOT is_error) AS n_rows,
        count(DISTINCT filename) FILTER (NOT is_error) AS n_members
    FROM listed FULL JOIN loaded USING (file_path)
    GROUP BY ALL
),
named AS (
    SELECT *, regexp_extract(
        file_path, '_([0-9]{6})_([a-z]+)_([0-9]{1,18})_([0-9]{1,18})[.]tgz$', ['week', 'kind', 'low', 'high']
    ) AS facts
    FROM counted
)
SELECT file_path,
    nullif(facts.high, '')::BIGINT - nullif(facts.low, '')::BIGINT + 1 AS n_expected,
    n_errors, n_rows, n_members,
    CASE WHEN is_listed IS NULL THEN 'unlisted'
        WHEN n_errors > 0 THEN 'damaged'
        WHEN n_rows = 0 THEN 'not_loaded'
        WHEN n_members < n_expected THEN 'short'
        WHEN n_rows > n_members THEN 'repeated'
        ELSE 'ok' END AS status
FROM named
