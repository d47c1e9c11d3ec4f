-- Each saved search with its words and matching documents, and the reason if it finds nothing.
WITH search_words AS (
    SELECT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS word FROM saved_searches
),
terms AS (SELECT DISTINCT * FROM search_words WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')),
texts AS (
    SELECT *, concat_ws(' ', title, array_to_string(flatten([a.p FOR a IN abstract IF a._lang = 'en']), ' ')) AS text
    FROM qualified_data
),
documents AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM texts),
wording AS (
    SELECT search_id, list(word) AS wanted,
        count(*) FILTER (word NOT IN (SELECT unnest(words) FROM documents)) AS n_unknown
    FROM terms
    GROUP BY search_id
),
matches AS (
    SELECT search_id, count(DISTINCT filename) AS n_found
    FROM saved_searches JOIN wording USING (search_id) JOIN documents ON list_has_all(words, wanted)
    WHERE (year_from IS NULL OR publication_year >= year_from) AND (year_to IS NULL OR publication_year <= year_to)
    GROUP BY search_id
)
SELECT search_id, coalesce(len(wanted), 0) AS n_words, coalesce(n_unknown, 0) AS n_unknown_words,
    coalesce(n_found, 0) AS n_docs,
    CASE WHEN n_found > 0 THEN 'ok'
         WHEN wanted IS NULL THEN 'no_words'
         WHEN year_from > year_to THEN 'reversed_years'
         WHEN n_unknown > 0 THEN 'unknown_word'
         ELSE 'too_narrow' END AS status
FROM saved_searches LEFT JOIN wording USING (search_id) LEFT JOIN matches USING (search_id)
