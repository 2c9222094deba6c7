SELECT
    'main' AS market,
    'INR crore' AS price_unit,
    count(*) AS n_rows,
    count(DISTINCT sector) AS n_areas,
    min(price_cr) AS min_price,
    max(price_cr) AS max_price,
    avg(price_cr) AS mean_price
FROM listings
UNION ALL
SELECT
    'usd', 'USD', count(*), count(DISTINCT neighborhood),
    min(price_usd), max(price_usd), avg(price_usd)
FROM listings_usd
UNION ALL
SELECT
    'inr', 'INR crore', count(*), count(DISTINCT sector),
    min(price_inr) / 1e7, max(price_inr) / 1e7, avg(price_inr) / 1e7
FROM listings_inr
