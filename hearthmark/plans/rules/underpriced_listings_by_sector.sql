WITH candidates AS (
    SELECT DISTINCT *, round(rule_price_cr - price_cr, 3) AS gap_cr
    FROM {{valued_listings}}
    WHERE price_cr > 0 AND rule_price_cr > price_cr
)
SELECT
    sector,
    row_number() OVER (PARTITION BY sector ORDER BY gap_cr DESC, listing_id)::INTEGER AS gap_rank,
    listing_id,
    price_cr,
    rule_price_cr,
    gap_cr
FROM candidates
QUALIFY gap_rank <= 10
