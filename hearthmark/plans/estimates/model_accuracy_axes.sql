WITH scores AS (
    SELECT
        market,
        model_name,
        unnest(['r2_score', 'accuracy']) AS axis_name,
        unnest([round(100 * r2, 1), round(100 - mape, 1)]) AS score
    FROM {{estimate_error_metrics}}
    WHERE model_name IN (
        'Linear Regression', 'Random Forest', 'Gradient Boosting', 'Neural Network'
    )
)
SELECT
    market,
    axis_name,
    max(score) FILTER (model_name = 'Linear Regression') AS linear_regression,
    max(score) FILTER (model_name = 'Random Forest') AS random_forest,
    max(score) FILTER (model_name = 'Gradient Boosting') AS gradient_boosting,
    max(score) FILTER (model_name = 'Neural Network') AS neural_network
FROM scores
GROUP BY market, axis_name
