WITH clamped AS (
    SELECT
        scenario_id,
        if(sqft IS NULL, NULL, least(greatest(sqft, 600), 5000)) AS sqft,
        if(bedrooms IS NULL, NULL, least(greatest(bedrooms, 1), 7)) AS bedrooms,
        if(bathrooms IS NULL, NULL, least(greatest(bathrooms, 1), 6)) AS bathrooms,
        if(age_years IS NULL, NULL, least(greatest(age_years, 0), 60)) AS age_years,
        if(school_rating IS NULL, NULL, least(greatest(school_rating, 1), 10)) AS school_rating,
        if(dist_downtown IS NULL, NULL, least(greatest(dist_downtown, 0.5), 35)) AS dist_downtown,
        if(garage_spaces IS NULL, NULL, least(greatest(garage_spaces, 0), 4)) AS garage_spaces,
        if(hoa IS NULL, NULL, least(greatest(hoa, 0), 500)) AS hoa
    FROM scenarios_usd
),
inputs AS (
    SELECT
        scenario_id,
        unnest([
            given.sqft, given.bedrooms, given.bathrooms, given.age_years,
            given.school_rating, given.dist_downtown, given.garage_spaces, given.hoa
        ]) AS given_value,
        unnest([
            clamped.sqft, clamped.bedrooms, clamped.bathrooms, clamped.age_years,
            clamped.school_rating, clamped.dist_downtown, clamped.garage_spaces, clamped.hoa
        ]) AS clamped_value
    FROM scenarios_usd AS given JOIN clamped USING (scenario_id)
)
SELECT
    clamped.*,
    count(*) FILTER (given_value <> clamped_value)::INTEGER AS n_clamped,
    count(*) FILTER (given_value IS NULL)::INTEGER AS n_missing
FROM clamped JOIN inputs USING (scenario_id)
GROUP BY ALL
