WITH names AS (
    SELECT unnest(list) AS name, generate_subscripts(list, 1) AS place
    FROM (
        SELECT [
            'bhk', 'carpet_area', 'floor_no', 'age_years', 'bathrooms', 'amenity_score',
            'dist_metro_km', 'dist_mall_km', 'price_cr'
        ] AS list
    )
),
cells AS (
    SELECT row_id, name, place, x
    FROM (
        SELECT
            row_number() OVER () AS row_id,
            unnest([
                bhk, carpet_area, floor_no, age_years, bathrooms, amenity_score,
                dist_metro_km, dist_mall_km, price_cr
            ]::DOUBLE[]) AS x,
            unnest(range(1, 10)) AS place
        FROM listings
    ) JOIN names USING (place)
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.place > b.place
GROUP BY a.name, b.name
