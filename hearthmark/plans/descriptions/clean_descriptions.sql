SELECT listing_id, clean_text, nlp_desc_length, nlp_word_count, nlp_unique_words
FROM {{listing_text_features}}
