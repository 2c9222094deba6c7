WITH homes AS (
    SELECT *, price / sqft AS rate
    FROM (
        SELECT 'usd' AS market, neighborhood AS area, price_usd AS price, sqft FROM listings_usd
        UNION ALL
        SELECT 'inr', sector, price_inr, sqft FROM listings_inr
    )
    WHERE area IS NOT NULL AND price > 0 AND sqft > 0
),
markets AS (SELECT market, quantile_cont(rate, 0.5) AS market_rate FROM homes GROUP BY market)
SELECT
    market,
    area,
    count(*) AS n_rows,
    avg(price) AS mean_price,
    quantile_cont(rate, 0.5) AS median_rate,
    100 * quantile_cont(rate, 0.5) / market_rate AS rate_index
FROM homes JOIN markets USING (market)
GROUP BY market, area, market_rate
