SELECT
    market,
    model_name,
    count(*) AS n_pairs,
    avg(CASE WHEN r <= 1 THEN r * r / 2 ELSE r - 0.5 END) AS huber_loss,
    avg(r) AS log_mae,
    count(*) FILTER (r > 1) AS n_gross
FROM (
    SELECT *, abs(ln(1 + actual) - ln(1 + estimate)) AS r
    FROM estimate_log
    WHERE actual > 0 AND estimate > -1
)
GROUP BY market, model_name
