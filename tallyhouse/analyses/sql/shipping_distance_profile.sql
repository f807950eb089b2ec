-- uses: order_outcomes, order_seller_revenue, zip_locations
WITH shipments AS (
    SELECT
        o.*,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(a.lat - b.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)
        )) AS km
    FROM order_outcomes AS o
    JOIN order_seller_revenue USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN zip_locations AS a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_locations AS b ON b.zip_code_prefix = customer_zip_code_prefix
    WHERE delivery_time_days IS NOT NULL
)
SELECT
    floor(km / 250)::BIGINT * 250 AS band_km,
    count(*) AS shipments,
    avg(delivery_time_days) AS mean_delivery_days,
    avg(on_time_flag) AS on_time_rate,
    avg(review_score) AS mean_review_score
FROM shipments
GROUP BY band_km
