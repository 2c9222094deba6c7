SELECT
    market,
    model_name,
    round(100 * r2, 1) AS r2_pct,
    round(mae / if(market = 'usd', 1e3, 1e5), 1) AS mae_scaled,
    round(rmse / if(market = 'usd', 1e3, 1e5), 1) AS rmse_scaled,
    if(market = 'usd', 'K', 'L') AS error_unit,
    round(metrics.mape, 2) AS mape,
    CASE
        WHEN r2_rank = 1 AND r2 IS NOT NULL THEN 'Best'
        WHEN r2 > 0.92 THEN 'Good'
        WHEN r2 > 0.90 THEN 'Fair'
        ELSE 'Baseline'
    END AS verdict,
    CASE
        WHEN metrics.mape < 12 THEN 'low'
        WHEN metrics.mape < 20 THEN 'medium'
        ELSE 'high'
    END AS mape_band
FROM {{estimate_error_metrics}} AS metrics
WHERE market IN ('usd', 'inr')
