WITH homes AS (SELECT listing_id AS home_id, * FROM listings),
attributes AS (
    SELECT COLUMNS(* EXCLUDE (
        listing_id, sector, tier, property_type, furnishing, facing, builder_grade,
        price_per_sqft, price_cr, description, listed_at
    ))::DOUBLE
    FROM listings
),
engineered AS (
    SELECT COLUMNS(* EXCLUDE (listing_id, age_bucket))::DOUBLE FROM {{engineered_listing_features}}
),
cells AS (
    SELECT feature_name, 'numeric' AS feature_kind, x
    FROM attributes UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(*)))
    UNION ALL
    SELECT feature_name, 'numeric', x
    FROM engineered UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name || '_enc', 'encoded', code
    FROM {{home_categories}} JOIN {{category_codes}} USING (column_name, category)
    UNION ALL
    SELECT feature_name, 'text', x
    FROM {{listing_text_features}} UNPIVOT (x FOR feature_name IN (COLUMNS('^nlp_')))
)
SELECT
    feature_name,
    feature_kind,
    count(*) - count(x) AS n_filled,
    avg(coalesce(x, 0)) AS mean_value,
    CASE
        WHEN count(DISTINCT coalesce(x, 0)) = 1 THEN 1 ELSE stddev_pop(coalesce(x, 0))
    END AS scale_value
FROM cells
GROUP BY feature_name, feature_kind
