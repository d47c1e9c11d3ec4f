-- Each document's five best English words by TF-IDF.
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
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM terms),
scored AS (SELECT *, tf * ln((SELECT count(DISTINCT filename) FROM qualified_data) / df) AS score FROM spread)
SELECT filename, (row_number() OVER (PARTITION BY filename ORDER BY round(score, 9) DESC, word))::INT AS rank,
    word, tf, df, score
FROM scored
QUALIFY rank <= 5
