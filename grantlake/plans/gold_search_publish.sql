-- The search document of every qualified row.
WITH english AS (
    SELECT *, [p FOR p IN flatten([a.p FOR a IN abstract IF a._lang = 'en']) IF p IS NOT NULL] AS paragraphs
    FROM qualified_data
),
documents AS (
    SELECT filename, file_path, title, list_aggregate(paragraphs, 'string_agg', ' ') AS abstract, publication_year
    FROM english
)
SELECT abstract, title, publication_year FROM documents
