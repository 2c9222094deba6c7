-- The unit-length TF-IDF vector of each row of a relation texts(text_id, description).
SELECT text_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight
FROM (
    SELECT text_id, term, tf, (1 + ln(tf)) * idf AS raw
    FROM {{term_counts}} JOIN {{description_vocabulary}} USING (term)
)
