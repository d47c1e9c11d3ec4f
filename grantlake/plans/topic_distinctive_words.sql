-- The twenty words with the highest log odds of standing in a positive list's documents.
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
entries AS (
    SELECT DISTINCT list_name, filename
    FROM path_lists JOIN qualified_data ON filename = string_split(path, '/')[2]
    WHERE ends_with(list_name, '.positive.txt')
),
sized AS (SELECT *, count(*) OVER (PARTITION BY list_name) AS n_in FROM entries),
counts AS (
    SELECT list_name, word, n_in, (SELECT count(DISTINCT filename) FROM qualified_data) - n_in AS n_out,
        count(*) AS n_listed, df - count(*) AS n_other
    FROM sized JOIN postings USING (filename)
    GROUP BY list_name, word, n_in, df
),
scored AS (
    SELECT *,
        ln((n_listed + 0.5) / (n_in - n_listed + 0.5)) - ln((n_other + 0.5) / (n_out - n_other + 0.5)) AS log_odds
    FROM counts
    WHERE n_listed >= 3
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY round(log_odds, 9) DESC, word))::INT AS rank,
    word, n_listed, n_other, log_odds
FROM scored
QUALIFY rank <= 20
