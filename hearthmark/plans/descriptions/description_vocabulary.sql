WITH texts AS (SELECT row_number() OVER () AS text_id, description FROM listings),
kept AS (
    SELECT term, sum(tf)::BIGINT AS n_occurrences, count(*) AS n_documents
    FROM {{term_counts}}
    GROUP BY term
    HAVING n_documents >= 3
    ORDER BY n_occurrences DESC, term
    LIMIT 3000
)
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
    n_occurrences,
    n_documents,
    ln((1 + (SELECT count(*) FROM listings)) / (1 + n_documents)) + 1 AS idf
FROM kept
