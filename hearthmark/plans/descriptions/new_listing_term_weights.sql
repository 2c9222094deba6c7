WITH texts AS (SELECT DISTINCT request_id AS text_id, description FROM new_listings)
SELECT text_id AS request_id, term, tf, weight FROM {{term_weights}}
