WITH clamped AS (
    SELECT
        scenario_id,
        if(sqft IS NULL, NULL, least(greatest(sqft, 400), 3000)) AS sqft,
        if(bhk IS NULL, NULL, least(greatest(bhk, 1), 5)) AS bhk,
        if(floor_no IS NULL, NULL, least(greatest(floor_no, 0), 40)) AS floor_no,
        if(age_years IS NULL, NULL, least(greatest(age_years, 0), 30)) AS age_years,
        if(amenities IS NULL, NULL, least(greatest(amenities, 1), 10)) AS amenities,
        if(dist_metro IS NULL, NULL, least(greatest(dist_metro, 0.2), 15)) AS dist_metro,
        if(dist_hub IS NULL, NULL, least(greatest(dist_hub, 0.5), 20)) AS dist_hub,
        if(parking IS NULL, NULL, least(greatest(parking, 0), 3)) AS parking
    FROM scenarios_inr
),
inputs AS (
    SELECT
        scenario_id,
        unnest([
            given.sqft, given.bhk, given.floor_no, given.age_years,
            given.amenities, given.dist_metro, given.dist_hub, given.parking
        ]) AS given_value,
        unnest([
            clamped.sqft, clamped.bhk, clamped.floor_no, clamped.age_years,
            clamped.amenities, clamped.dist_metro, clamped.dist_hub, clamped.parking
        ]) AS clamped_value
    FROM scenarios_inr AS given JOIN clamped USING (scenario_id)
)
SELECT
    clamped.*,
    count(*) FILTER (given_value <> clamped_value)::INTEGER AS n_clamped,
    count(*) FILTER (given_value IS NULL)::INTEGER AS n_missing
FROM clamped JOIN inputs USING (scenario_id)
GROUP BY ALL
