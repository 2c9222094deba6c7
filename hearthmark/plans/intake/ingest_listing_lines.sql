WITH fields AS (
    SELECT
        line_id,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
            )
        ) AS f
    FROM listing_lines
    WHERE regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){25}')
),
records AS (
    SELECT
        line_id,
        TRY_CAST(f[1] AS BIGINT) AS listing_id,
        f[2] AS sector,
        f[3] AS tier,
        f[4] AS property_type,
        TRY_CAST(f[5] AS INTEGER) AS bhk,
        TRY_CAST(f[6] AS INTEGER) AS carpet_area,
        TRY_CAST(f[7] AS INTEGER) AS super_area,
        TRY_CAST(f[8] AS INTEGER) AS floor_no,
        TRY_CAST(f[9] AS INTEGER) AS total_floors,
        TRY_CAST(f[10] AS INTEGER) AS age_years,
        TRY_CAST(f[11] AS INTEGER) AS bathrooms,
        TRY_CAST(f[12] AS INTEGER) AS balconies,
        f[13] AS furnishing,
        f[14] AS facing,
        f[15] AS builder_grade,
        TRY_CAST(f[16] AS INTEGER) AS parking,
        TRY_CAST(f[17] AS DOUBLE) AS amenity_score,
        TRY_CAST(f[18] AS DOUBLE) AS dist_metro_km,
        TRY_CAST(f[19] AS DOUBLE) AS dist_school_km,
        TRY_CAST(f[20] AS DOUBLE) AS dist_hospital_km,
        TRY_CAST(f[21] AS DOUBLE) AS dist_mall_km,
        TRY_CAST(f[22] AS DOUBLE) AS dist_airport_km,
        TRY_CAST(f[23] AS DOUBLE) AS price_per_sqft,
        TRY_CAST(f[24] AS DOUBLE) AS price_cr,
        f[25] AS description
    FROM fields
    WHERE regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND len(list_filter(
            list_select(f, [5, 6, 7, 8, 9, 10, 11, 12, 16]),
            lambda x: x IS NOT NULL
                AND (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS INTEGER) IS NULL)
        )) = 0
        AND len(list_filter(
            list_select(f, [17, 18, 19, 20, 21, 22, 23, 24]),
            lambda x: x IS NOT NULL AND NOT (
                regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)
            )
        )) = 0
)
SELECT
    line_id,
    CASE
        WHEN starts_with(raw_line, 'listing_id,') THEN 'header'
        WHEN listing_id IS NULL THEN 'rejected'
        ELSE 'ok'
    END AS status,
    records.* EXCLUDE (line_id)
FROM listing_lines LEFT JOIN records USING (line_id)
