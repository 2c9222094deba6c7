WITH measured AS (
    SELECT 'price' AS series, price_cr AS x, 60 AS n_bins FROM listings WHERE price_cr IS NOT NULL
    UNION ALL
    SELECT 'log_price', ln(1 + price_cr), 60 FROM listings WHERE price_cr > -1
)
SELECT series AS measure, * EXCLUDE (series) FROM {{equal_width_bins}}
