WITH prices AS (
    SELECT
        tier,
        list_position(
            ['budget', 'affordable', 'mid', 'premium', 'luxury', 'ultra_luxury'], tier
        )::INTEGER AS tier_order,
        price_cr
    FROM listings
    WHERE price_cr IS NOT NULL
),
boxes AS (
    SELECT
        tier,
        quantile_cont(price_cr, 0.25) AS q1,
        quantile_cont(price_cr, 0.50) AS median_price,
        quantile_cont(price_cr, 0.75) AS q3
    FROM prices
    WHERE tier_order IS NOT NULL
    GROUP BY tier
),
fenced AS (
    SELECT *, price_cr BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM prices JOIN boxes USING (tier)
)
SELECT
    tier,
    tier_order,
    count(*) AS n_rows,
    q1,
    median_price,
    q3,
    least(min(price_cr) FILTER (inside), q1) AS whisker_low,
    greatest(max(price_cr) FILTER (inside), q3) AS whisker_high,
    median_price - 1.57 * (q3 - q1) / sqrt(count(*)) AS notch_low,
    median_price + 1.57 * (q3 - q1) / sqrt(count(*)) AS notch_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY tier, tier_order, q1, median_price, q3
