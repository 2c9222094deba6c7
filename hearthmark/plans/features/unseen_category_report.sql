WITH homes AS (SELECT request_id AS home_id, * FROM new_listings),
codes AS {{category_codes}},
fallbacks AS (SELECT column_name, min(category) AS fallback_category FROM codes GROUP BY ALL)
SELECT column_name, category, count(DISTINCT home_id) AS n_requests, fallback_category
FROM {{home_categories}}
ANTI JOIN codes USING (column_name, category)
LEFT JOIN fallbacks USING (column_name)
WHERE column_name <> 'age_bucket'
GROUP BY ALL
