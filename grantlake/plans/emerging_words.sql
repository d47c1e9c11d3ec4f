-- Each year's ten English words whose number of documents grew most since the year before.
WITH years AS (SELECT publication_year, count(DISTINCT filename) AS n FROM qualified_data GROUP BY ALL),
texts AS (
    SELECT filename, publication_year, unnest(flatten([a.p FOR a IN abstract IF a._lang = 'en'])) AS text
    FROM qualified_data
),
words AS (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts),
counts AS (
    SELECT publication_year, word, count(DISTINCT filename) AS n_docs
    FROM words
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
    GROUP BY ALL
),
compared AS (
    SELECT counts.*, coalesce(earlier.n_docs, 0) AS n_docs_before, last_year.n / this_year.n AS correction
    FROM counts
    JOIN years AS this_year ON this_year.publication_year = counts.publication_year
    JOIN years AS last_year ON last_year.publication_year = counts.publication_year - 1
    LEFT JOIN counts AS earlier
        ON earlier.word = counts.word AND earlier.publication_year = last_year.publication_year
)
SELECT publication_year,
    (row_number() OVER (
        PARTITION BY publication_year ORDER BY (n_docs + 1) / (n_docs_before + 1) DESC, word
    ))::INT AS rank,
    word, n_docs, n_docs_before, (n_docs + 1) / (n_docs_before + 1) * correction AS growth
FROM compared
WHERE n_docs >= 3
QUALIFY rank <= 10
