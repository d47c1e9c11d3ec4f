-- Each word's documents in filename order, in blocks of a thousand.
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
placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY filename) - 1) // 1000)::INT AS block_no,
        count(*) OVER (PARTITION BY word) AS df
    FROM terms
)
SELECT word, block_no, count(*)::INT AS n_docs, df,
    string_agg(filename || ':' || tf, ',' ORDER BY filename) AS postings
FROM placed
GROUP BY ALL
