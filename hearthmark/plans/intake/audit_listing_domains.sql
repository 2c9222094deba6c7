-- Each check is null where its column is.
WITH checks AS (
    SELECT
        bhk BETWEEN 1 AND 4 AS bhk,
        carpet_area BETWEEN 300 AND 6000 AS carpet_area,
        floor_no BETWEEN 0 AND 29 AS floor_no,
        total_floors >= 4 AS total_floors,
        age_years BETWEEN 0 AND 19 AS age_years,
        balconies BETWEEN 0 AND 3 AS balconies,
        parking BETWEEN 0 AND 2 AS parking,
        amenity_score BETWEEN 0 AND 10 AS amenity_score,
        dist_airport_km BETWEEN 10 AND 40 AS dist_airport_km,
        dist_metro_km >= 0 AS dist_metro_km,
        dist_school_km >= 0 AS dist_school_km,
        dist_hospital_km >= 0 AS dist_hospital_km,
        dist_mall_km >= 0 AS dist_mall_km,
        CASE WHEN sector IS NOT NULL THEN sector IN (SELECT sector FROM sectors) END AS sector,
        CASE WHEN tier IS NOT NULL THEN tier IN (SELECT tier FROM sectors) END AS tier,
        furnishing IN ('Unfurnished', 'Semi-Furnished', 'Fully Furnished') AS furnishing,
        builder_grade IN ('A-Grade', 'B-Grade', 'Tier-1', 'Tier-2', 'Independent') AS builder_grade,
        price_cr > 0 AS price_cr
    FROM listings
)
SELECT
    column_name,
    count(*) FILTER (passed IS NULL) AS n_null,
    count(*) FILTER (NOT passed) AS n_invalid,
    count(*) FILTER (passed) AS n_valid
FROM checks UNPIVOT INCLUDE NULLS (passed FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
