SELECT
    estimate_id,
    market,
    model_name,
    actual,
    estimate,
    e AS residual,
    0.9 * min(least(actual, estimate)) OVER (PARTITION BY market) AS axis_low,
    1.1 * max(greatest(actual, estimate)) OVER (PARTITION BY market) AS axis_high
FROM {{settled_estimates}} JOIN {{best_logged_models}} USING (market, model_name)
