-- The newest qualified row of each file that a topic list names.
WITH english AS (
    SELECT *, [p FOR p IN flatten([a.p FOR a IN abstract IF a._lang = 'en']) IF p IS NOT NULL] AS paragraphs
    FROM qualified_data
),
documents AS (
    SELECT filename, file_path, title, list_aggregate(paragraphs, 'string_agg', ' ') AS abstract, publication_year
    FROM english
)
SELECT list_name, filename, title, abstract, publication_year
FROM path_lists JOIN documents ON filename = string_split(path, '/')[2]
QUALIFY 1 = row_number() OVER (
    PARTITION BY list_name, filename
    ORDER BY file_path DESC, title DESC NULLS LAST, abstract DESC NULLS LAST, publication_year DESC NULLS LAST
)
