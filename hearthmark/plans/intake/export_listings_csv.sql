SELECT
    count(*) AS n_rows,
    26 AS n_columns,
    count(DISTINCT nullif(sector, '')) AS n_sectors,
    min(price_cr) AS min_price,
    max(price_cr) AS max_price,
    avg(price_cr) AS mean_price,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM listings
