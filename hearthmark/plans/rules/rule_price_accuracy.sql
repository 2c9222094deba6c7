WITH priced AS (
    SELECT 'main' AS market, price_cr AS listed, rule_price_cr AS ruled FROM {{valued_listings}}
    UNION ALL
    SELECT 'usd', price_usd, rule_price_usd
    FROM listings_usd JOIN {{rule_price_usd}} USING (listing_id)
    UNION ALL
    SELECT 'inr', price_inr, rule_price_inr
    FROM listings_inr JOIN {{rule_price_inr}} USING (listing_id)
),
errors AS (
    SELECT
        market,
        CASE WHEN listed > 0 AND ruled IS NOT NULL THEN listed END AS actual,
        actual - ruled AS e
    FROM priced
)
SELECT
    market,
    count(*) AS n_rows,
    count(e) AS n_pairs,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
    100 * avg(abs(e) / actual) AS mape
FROM errors
GROUP BY market
