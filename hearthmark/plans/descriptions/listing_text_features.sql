-- Every listing's price, cleaned description and hand-made description features.
SELECT
    listing_id,
    price_cr,
    clean_text,
    length(clean_text)::INTEGER AS nlp_desc_length,
    len(regexp_extract_all(clean_text, '[^ ]+'))::INTEGER AS nlp_word_count,
    len(list_distinct(regexp_extract_all(clean_text, '[^ ]+')))::INTEGER AS nlp_unique_words,
    len(list_filter([
        'luxury', 'premium', 'elegant', 'stunning', 'lavish', 'opulent', 'exclusive',
        'world-class', 'magnificent', 'breathtaking', 'prestigious', 'ultra', 'high-end',
        'sophisticated', 'palatial'
    ], lambda entry: contains(clean_text, entry)))::INTEGER AS nlp_luxury_score,
    len(list_filter([
        'spacious', 'bright', 'airy', 'modern', 'renovated', 'well-maintained', 'peaceful',
        'quiet', 'green', 'certified', 'vastu', 'rera', 'panoramic', 'excellent', 'prime',
        'ideal', 'convenient', 'affordable'
    ], lambda entry: contains(clean_text, entry)))::INTEGER AS nlp_positive_score,
    len(list_filter([
        'noisy', 'small', 'cramped', 'old', 'dark', 'limited', 'tight', 'dated', 'basic',
        'rundown', 'maintenance'
    ], lambda entry: contains(clean_text, entry)))::INTEGER AS nlp_negative_score,
    len(list_filter([
        'pool', 'gym', 'clubhouse', 'security', 'backup', 'parking', 'garden', 'jogging',
        'tennis', 'squash', 'badminton', 'kids', 'spa', 'concierge', 'ev', 'solar', 'rooftop',
        'library', 'business'
    ], lambda entry: contains(clean_text, entry)))::INTEGER AS nlp_amenity_mentions,
    nlp_luxury_score + nlp_positive_score - nlp_negative_score AS nlp_overall_sentiment,
    contains(clean_text, 'ready to move')::INTEGER AS nlp_ready_to_move,
    contains(clean_text, 'under construction')::INTEGER AS nlp_under_construction,
    contains(clean_text, 'rera')::INTEGER AS nlp_has_rera,
    contains(clean_text, 'vastu')::INTEGER AS nlp_has_vastu,
    contains(clean_text, 'metro')::INTEGER AS nlp_has_metro,
    contains(clean_text, 'school')::INTEGER AS nlp_has_school,
    contains(clean_text, 'hospital')::INTEGER AS nlp_has_hospital,
    contains(clean_text, 'mall')::INTEGER AS nlp_has_mall,
    contains(clean_text, 'park')::INTEGER AS nlp_has_park,
    contains(clean_text, 'gym')::INTEGER AS nlp_has_gym,
    contains(clean_text, 'pool')::INTEGER AS nlp_has_pool,
    contains(clean_text, 'security')::INTEGER AS nlp_has_security,
    contains(clean_text, 'corner')::INTEGER AS nlp_has_corner,
    contains(clean_text, 'green')::INTEGER AS nlp_has_green
FROM (SELECT *, {{clean_text}} AS clean_text FROM listings)
