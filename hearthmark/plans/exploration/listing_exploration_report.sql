SELECT
    'price' AS section,
    unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
    unnest(range(1, 9))::INTEGER AS item_order,
    unnest([n_values, mean_value, std_value, min_value, p25, p50, p75, max_value]) AS stat_value,
    NULL::INTEGER AS bar_length
FROM {{numeric_column_profile}}
WHERE column_name = 'price_cr'
UNION ALL
SELECT
    'correlation',
    column_b,
    row_number() OVER (ORDER BY round(correlation, 12) DESC NULLS LAST, column_b)::INTEGER,
    correlation,
    floor(20 * abs(correlation))::INTEGER
FROM {{feature_correlations}}
WHERE column_a = 'price_cr'
