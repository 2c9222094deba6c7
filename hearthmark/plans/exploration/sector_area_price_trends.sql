SELECT
    sector,
    count(*) AS n_rows,
    CASE WHEN count(DISTINCT carpet_area) > 1 THEN regr_slope(price_cr, carpet_area) END AS slope,
    CASE
        WHEN count(DISTINCT carpet_area) > 1 THEN regr_intercept(price_cr, carpet_area)
    END AS intercept,
    CASE
        WHEN count(DISTINCT carpet_area) > 1 AND count(DISTINCT price_cr) > 1
        THEN corr(price_cr, carpet_area)
    END AS correlation
FROM listings
WHERE sector IS NOT NULL AND price_cr > 0 AND carpet_area > 0
GROUP BY sector
