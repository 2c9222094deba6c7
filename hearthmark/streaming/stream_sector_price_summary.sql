SELECT
    sector,
    count(*) AS n_rows,
    count(price_cr) AS n_priced,
    min(price_cr) AS min_price,
    max(price_cr) AS max_price,
    avg(price_cr) AS mean_price
FROM listings
WHERE sector IS NOT NULL
GROUP BY sector
