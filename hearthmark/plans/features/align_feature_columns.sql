SELECT
    listing_id,
    coalesce(bhk, 0)::DOUBLE AS bhk,
    coalesce(sqft, 0)::DOUBLE AS carpet_area,
    0::DOUBLE AS super_area,
    coalesce(floor_no, 0)::DOUBLE AS floor_no,
    0::DOUBLE AS total_floors,
    coalesce(age_years, 0)::DOUBLE AS age_years,
    0::DOUBLE AS bathrooms,
    0::DOUBLE AS balconies,
    coalesce(parking, 0)::DOUBLE AS parking,
    coalesce(amenities, 0) AS amenity_score,
    coalesce(dist_metro, 0) AS dist_metro_km,
    0::DOUBLE AS dist_school_km,
    0::DOUBLE AS dist_hospital_km,
    0::DOUBLE AS dist_mall_km,
    0::DOUBLE AS dist_airport_km
FROM listings_inr
