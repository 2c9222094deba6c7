WITH tied AS (
    SELECT *, if(metric = 'r2', -metric_value, metric_value) AS badness
    FROM {{estimate_error_metrics}} UNPIVOT (metric_value FOR metric IN (r2, mae, mape))
    QUALIFY badness - min(badness) OVER (PARTITION BY market, metric)
        <= 1e-11 * greatest(abs(badness), 1)
)
SELECT market, metric, model_name, metric_value
FROM tied
QUALIFY row_number() OVER (PARTITION BY market, metric ORDER BY model_name) = 1
