SELECT
    listing_id,
    carpet_area / nullif(super_area::DOUBLE + 1, 0) AS area_ratio,
    floor_no / nullif(total_floors::DOUBLE + 1, 0) AS floor_ratio,
    bathrooms / nullif(bhk::DOUBLE, 0) AS bath_per_bhk,
    {{age_bucket}} AS age_bucket,
    coalesce(dist_metro_km <= 1.5, false)::INTEGER AS metro_accessible,
    coalesce(tier IN ('luxury', 'ultra_luxury'), false)::INTEGER AS premium_location,
    1 / nullif(dist_metro_km + 0.1, 0)
        + 1 / nullif(dist_school_km + 0.1, 0)
        + 1 / nullif(dist_mall_km + 0.1, 0) AS total_connectivity,
    CASE WHEN carpet_area > -1 THEN ln(1 + carpet_area::DOUBLE) END AS log_carpet_area,
    CASE WHEN dist_metro_km > -1 THEN ln(1 + dist_metro_km) END AS log_dist_metro,
    price_cr * 1e7 / nullif(carpet_area, 0) AS price_per_sqft_approx
FROM listings
