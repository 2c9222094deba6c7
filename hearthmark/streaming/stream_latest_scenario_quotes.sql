WITH requests AS (
    SELECT DISTINCT 'usd' AS market, session_id, requested_at, scenario_id, base_quote
    FROM scenarios_usd JOIN {{usd_scenario_quotes}} USING (scenario_id)
    UNION ALL
    SELECT DISTINCT 'inr', session_id, requested_at, scenario_id, base_quote
    FROM scenarios_inr JOIN {{inr_scenario_quotes}} USING (scenario_id)
)
SELECT
    market,
    session_id,
    count(*) OVER (PARTITION BY market, session_id) AS n_requests,
    scenario_id,
    base_quote
FROM requests
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, session_id ORDER BY requested_at DESC, scenario_id DESC
) = 1
