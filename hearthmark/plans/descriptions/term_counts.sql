-- How often each word and word pair occurs in each row of a relation texts(text_id, description).
WITH words AS (
    SELECT text_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT text_id, string_split({{clean_text}}, ' ') AS list FROM texts)
),
tokens AS (
    SELECT text_id, word, lead(word) OVER (PARTITION BY text_id ORDER BY place) AS next_word
    FROM words
    WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words)
)
SELECT text_id, term, count(*)::INTEGER AS tf
FROM (SELECT text_id, unnest([word, word || ' ' || next_word]) AS term FROM tokens)
WHERE term IS NOT NULL
GROUP BY text_id, term
