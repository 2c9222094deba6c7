WITH correlations AS (
    SELECT feature_name, avg(x) AS mean_value, nullif(corr(x, price_cr), 'NaN') AS correlation
    FROM {{listing_text_features}} UNPIVOT (x FOR feature_name IN (COLUMNS('^nlp_')))
    WHERE price_cr IS NOT NULL
    GROUP BY feature_name
)
SELECT
    *,
    row_number() OVER (
        ORDER BY round(correlation, 12) DESC NULLS LAST, feature_name
    )::INTEGER AS correlation_rank
FROM correlations
