SELECT
    listing_id,
    sector,
    base_price,
    sectors.tier AS sector_tier,
    coalesce(listings.tier = sectors.tier, false) AS tier_agrees
FROM listings JOIN sectors USING (sector)
