WITH homes AS (SELECT DISTINCT request_id AS home_id, * FROM new_listings)
SELECT
    home_id AS request_id,
    coalesce(max(code) FILTER (column_name = 'sector'), 0) AS sector_enc,
    coalesce(max(code) FILTER (column_name = 'property_type'), 0) AS property_type_enc,
    coalesce(max(code) FILTER (column_name = 'furnishing'), 0) AS furnishing_enc,
    coalesce(max(code) FILTER (column_name = 'facing'), 0) AS facing_enc,
    coalesce(max(code) FILTER (column_name = 'builder_grade'), 0) AS builder_grade_enc,
    coalesce(max(code) FILTER (column_name = 'tier'), 0) AS tier_enc,
    coalesce(max(code) FILTER (column_name = 'age_bucket'), 0) AS age_bucket_enc,
    count(*) FILTER (code IS NULL)::INTEGER AS n_unseen
FROM {{home_categories}} LEFT JOIN {{category_codes}} USING (column_name, category)
GROUP BY home_id
