SELECT
    market,
    model_name,
    strftime(estimated_at, '%Y-%m') AS estimate_month,
    count(*) AS n_pairs,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
    100 * avg(abs(e) / actual) AS mape
FROM {{settled_estimates}}
GROUP BY ALL
