WITH homes AS (SELECT listing_id AS home_id, * FROM listings)
SELECT
    column_name,
    category,
    (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code,
    count(*) AS n_rows
FROM {{home_categories}}
GROUP BY column_name, category
