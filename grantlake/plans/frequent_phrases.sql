-- The runs of two or three English words, without a stop word, that five documents hold.
WITH texts AS (
    SELECT filename, unnest(flatten([a.p FOR a IN abstract IF a._lang = 'en'])) AS text FROM qualified_data
),
split AS (
    SELECT filename, row_number() OVER () AS text_no, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words
    FROM texts
),
placed AS (SELECT filename, text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (SELECT *, IF(word NOT IN (SELECT word FROM stop_words WHERE lang = 'en'), word, NULL) AS term FROM placed),
runs AS (
    SELECT filename, term || ' ' || lead(term) OVER onward AS two, lead(term, 2) OVER onward AS third
    FROM kept
    WINDOW onward AS (PARTITION BY text_no ORDER BY place)
),
phrases AS (
    SELECT filename, two AS phrase, 2 AS n_words FROM runs
    UNION ALL
    SELECT filename, two || ' ' || third, 3 FROM runs
)
SELECT phrase, n_words, count(*) AS n, count(DISTINCT filename) AS n_docs
FROM phrases
WHERE phrase IS NOT NULL
GROUP BY ALL
HAVING n_docs >= 5
