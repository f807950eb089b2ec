-- uses: zip_locations
WITH counted AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        geolocation_city AS city,
        geolocation_state AS state,
        count(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_rows,
        count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_rows
    FROM raw_geolocation
)
SELECT
    zip_code_prefix,
    count(*) AS row_count,
    coalesce(point_count, 0) AS point_count,
    lat,
    lng,
    first(city ORDER BY city_rows DESC, city) AS city,
    first(state ORDER BY state_rows DESC, state) AS state
FROM counted
LEFT JOIN zip_locations USING (zip_code_prefix)
GROUP BY ALL
