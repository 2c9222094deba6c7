WITH texts AS (SELECT DISTINCT listing_id AS text_id, description FROM listings)
SELECT text_id AS listing_id, term, tf, weight FROM {{term_weights}}
