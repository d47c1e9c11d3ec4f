-- The documents of each positive list per publication year, and their share of all documents of that year.
WITH years AS (
    SELECT filename, max(publication_year) AS publication_year
    FROM qualified_data
    WHERE publication_year IS NOT NULL
    GROUP BY filename
),
documents AS (SELECT *, count(*) OVER (PARTITION BY publication_year) AS n_documents FROM years)
SELECT list_name, publication_year, count(DISTINCT filename) AS n_listed, n_documents, n_listed / n_documents AS share
FROM path_lists JOIN documents ON filename = string_split(path, '/')[2]
WHERE ends_with(list_name, '.positive.txt')
GROUP BY list_name, publication_year, n_documents
