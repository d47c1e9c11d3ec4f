-- The words that are no stop words yet but stand in a fifth of their language's documents.
WITH abstracts AS (SELECT filename, unnest(abstract) AS a FROM qualified_data),
paragraphs AS (SELECT filename, a._lang AS lang, unnest(a.p) AS text FROM abstracts),
words AS (SELECT filename, lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM paragraphs),
totals AS (SELECT lang, count(DISTINCT filename) AS n_lang_docs FROM words GROUP BY ALL),
counts AS (SELECT lang, word, count(DISTINCT filename) AS n_docs FROM words GROUP BY ALL)
SELECT lang, word, n_docs, n_lang_docs, n_docs / n_lang_docs AS doc_share
FROM counts JOIN totals USING (lang) ANTI JOIN stop_words USING (lang, word)
WHERE n_docs >= 5 AND 5 * n_docs >= n_lang_docs
