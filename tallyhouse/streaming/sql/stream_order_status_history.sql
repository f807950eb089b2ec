-- Within a run, a version's place among all of its order's versions and among those of its status rise together.
WITH versions AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY extracted_at)
        - row_number() OVER (PARTITION BY order_id, order_status ORDER BY extracted_at) AS run
    FROM (SELECT DISTINCT order_id, extracted_at, order_status FROM raw_order_updates)
)
SELECT
    order_id,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY order_id ORDER BY min(extracted_at)) AS valid_to,
    order_status,
    count(*) AS versions
FROM versions
GROUP BY order_id, order_status, run
