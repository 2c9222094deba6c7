SELECT
    sector,
    row_number() OVER (ORDER BY round(avg(price_cr), 12) DESC, sector)::INTEGER AS price_rank,
    count(*) AS n_rows,
    avg(price_cr) AS mean_price
FROM listings
WHERE sector IS NOT NULL AND price_cr IS NOT NULL
GROUP BY sector
QUALIFY price_rank <= 10
