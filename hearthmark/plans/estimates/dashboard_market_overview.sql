WITH prices AS (
    SELECT
        'usd' AS market,
        'USD' AS currency,
        avg(price_usd) AS mean_price,
        '$' || round(avg(price_usd) / 1e3)::BIGINT || 'K' AS mean_price_text
    FROM listings_usd
    UNION ALL
    SELECT 'inr', 'INR', avg(price_inr), '₹' || round(avg(price_inr) / 1e5)::BIGINT || 'L'
    FROM listings_inr
)
SELECT
    market,
    currency,
    model_name AS best_model,
    array_to_string(list_transform(string_split(model_name, ' '), lambda word: word[1]), '')
        AS model_initials,
    round(100 * r2, 1) AS r2_pct,
    round(mape, 2) AS mape,
    mean_price,
    mean_price_text
FROM prices LEFT JOIN {{best_logged_models}} USING (market)
