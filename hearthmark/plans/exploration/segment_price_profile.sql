SELECT
    {{age_bucket}} AS age_bucket,
    coalesce(dist_metro_km <= 1.5, false)::INTEGER AS metro_accessible,
    coalesce(tier IN ('luxury', 'ultra_luxury'), false)::INTEGER AS premium_location,
    count(*) AS n_rows,
    avg(price_cr) AS mean_price,
    quantile_cont(price_cr, 0.5) AS median_price,
    avg(price_cr * 1e7 / carpet_area) AS mean_rate
FROM listings
WHERE price_cr > 0 AND carpet_area > 0
GROUP BY ALL
