-- uses: order_histories
SELECT
    customer_unique_id,
    min(order_purchase_timestamp) AS burst_start,
    max(order_purchase_timestamp) AS burst_end,
    count(*) AS order_count
FROM (
    SELECT
        *,
        count(*) FILTER (days_since_previous > 0) OVER (PARTITION BY customer_unique_id ORDER BY order_sequence)
            AS burst
    FROM order_histories
    WHERE customer_unique_id IS NOT NULL
)
GROUP BY customer_unique_id, burst
HAVING count(*) >= 2
