-- The ten best documents of each saved search by BM25.
WITH texts AS (
    SELECT filename, title AS text FROM qualified_data
    UNION
    SELECT filename, unnest(flatten([a.p FOR a IN abstract IF a._lang = 'en'])) FROM qualified_data
),
words AS (SELECT filename, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts),
terms AS (
    SELECT filename, word, count(*) AS tf
    FROM words
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
    GROUP BY ALL
),
postings AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM terms),
years AS (SELECT filename, max(publication_year) AS publication_year FROM qualified_data GROUP BY ALL),
documents AS (
    SELECT filename, publication_year, coalesce(sum(tf), 0)::DOUBLE AS n_words
    FROM years LEFT JOIN terms USING (filename)
    GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER () AS n, n_words / avg(n_words) OVER () AS relative_length FROM documents),
searches AS (
    SELECT DISTINCT *, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS word FROM saved_searches
),
scored AS (
    SELECT search_id, filename,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM searches JOIN postings USING (word) JOIN sized USING (filename)
    WHERE (year_from IS NULL OR publication_year >= year_from) AND (year_to IS NULL OR publication_year <= year_to)
    GROUP BY ALL
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, filename))::INT AS rank,
    filename, score
FROM scored
QUALIFY rank <= 10
