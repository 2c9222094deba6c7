SELECT
    model_name,
    coalesce(tier, 'unknown') AS tier,
    count(*) AS n_pairs,
    avg(e) AS mean_residual,
    avg(abs(e)) AS mae,
    100 * avg(abs(e) / actual) AS mape
FROM {{settled_estimates}} LEFT JOIN sectors ON sector = area
WHERE market = 'main'
GROUP BY ALL
