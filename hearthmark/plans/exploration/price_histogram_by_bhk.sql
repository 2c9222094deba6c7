WITH measured AS (
    SELECT bhk AS series, price_cr AS x, 30 AS n_bins
    FROM listings
    WHERE bhk IS NOT NULL AND price_cr IS NOT NULL
)
SELECT series AS bhk, bin_no, bin_low, bin_high, n_rows FROM {{equal_width_bins}}
