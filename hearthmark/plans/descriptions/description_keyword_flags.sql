SELECT listing_id, nlp_ready_to_move, nlp_under_construction, COLUMNS('^nlp_has_')
FROM {{listing_text_features}}
