-- The twenty most frequent words of each language and publication year.
WITH abstracts AS (SELECT publication_year, unnest(abstract) AS a FROM qualified_data),
paragraphs AS (SELECT publication_year, coalesce(a._lang, 'und') AS lang, unnest(a.p) AS text FROM abstracts),
words AS (
    SELECT lang, publication_year, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
    FROM paragraphs
),
counts AS (SELECT *, count(*) AS n FROM words ANTI JOIN stop_words USING (lang, word) GROUP BY ALL)
SELECT lang, publication_year, (row_number() OVER (peers ORDER BY n DESC, word))::INT AS rank, word, n,
    n / sum(n) OVER peers AS share
FROM counts
WINDOW peers AS (PARTITION BY lang, publication_year)
QUALIFY rank <= 20
