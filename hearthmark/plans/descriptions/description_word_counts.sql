-- How often each word of four or more letters a-z occurs in the descriptions, fillers aside.
SELECT word, count(*) AS n_occurrences
FROM (SELECT unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+')) AS word FROM listings)
WHERE regexp_full_match(word, '[a-z]{4,}') AND word NOT IN (
    'this', 'that', 'with', 'from', 'have', 'will', 'been', 'very', 'also', 'more', 'than',
    'they', 'their', 'make', 'room', 'area', 'unit', 'located', 'near'
)
GROUP BY word
