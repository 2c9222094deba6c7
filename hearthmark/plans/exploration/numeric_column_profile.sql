WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        listing_id, sector, tier, property_type, furnishing, facing, builder_grade, description,
        listed_at
    ))::DOUBLE
    FROM listings
)
SELECT
    column_name,
    count(x) AS n_values,
    count(*) - count(x) AS n_null,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
