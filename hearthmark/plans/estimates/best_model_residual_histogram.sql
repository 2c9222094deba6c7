WITH measured AS (
    SELECT market AS series, residual AS x, 50 AS n_bins FROM {{best_model_actual_vs_estimate}}
)
SELECT market, bin_no, model_name, bin_low, bin_high, n_rows, mean_value AS mean_residual
FROM {{equal_width_bins}} JOIN {{best_logged_models}} ON market = series
