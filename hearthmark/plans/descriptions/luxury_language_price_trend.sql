WITH counted AS (
    SELECT
        price_cr,
        len(list_filter([
            'luxury', 'premium', 'elegant', 'stunning', 'lavish', 'opulent', 'exclusive',
            'world-class', 'magnificent', 'breathtaking', 'prestigious', 'ultra', 'high-end',
            'sophisticated', 'palatial'
        ], lambda word: contains(lower(coalesce(description, '')), word)))::INTEGER AS luxury_count
    FROM listings
    WHERE price_cr IS NOT NULL
)
SELECT
    luxury_count,
    count(*) AS n_rows,
    avg(price_cr) AS mean_price,
    slope,
    intercept,
    intercept + slope * luxury_count AS trend_price
FROM (
    SELECT
        *,
        (SELECT nullif(regr_slope(price_cr, luxury_count), 'NaN') FROM counted) AS slope,
        (SELECT nullif(regr_intercept(price_cr, luxury_count), 'NaN') FROM counted) AS intercept
    FROM counted
)
GROUP BY luxury_count, slope, intercept
ORDER BY luxury_count
LIMIT 8
