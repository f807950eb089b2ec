-- Each zip prefix at the medians of its distinct complete points.
SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM raw_geolocation)
    AS points(zip_code_prefix, lat, lng)
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY zip_code_prefix
