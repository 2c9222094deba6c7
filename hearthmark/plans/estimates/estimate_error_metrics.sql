WITH metrics AS (
    SELECT
        market,
        model_name,
        count(*) AS n_pairs,
        avg(abs(e)) AS mae,
        sqrt(avg(e * e)) AS rmse,
        CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
        100 * avg(abs(e) / actual) AS mape
    FROM {{settled_estimates}}
    GROUP BY market, model_name
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY market ORDER BY round(r2, 12) DESC NULLS LAST, model_name
    )::INTEGER AS r2_rank
FROM metrics
