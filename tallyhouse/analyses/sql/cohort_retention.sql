-- uses: join_customer_inner
WITH cohorts AS (
    SELECT
        customer_unique_id,
        date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM join_customer_inner
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_purchase_timestamp) AS month_offset,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM join_customer_inner
JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, month_offset, cohort_size
