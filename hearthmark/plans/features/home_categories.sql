-- One row for each row and coded column of a relation homes, which has a home_id.
SELECT home_id, column_name, coalesce(category, 'nan') AS category
FROM (SELECT *, {{age_bucket}} AS age_bucket FROM homes)
UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (
        sector, property_type, furnishing, facing, builder_grade, tier, age_bucket
    )
)
