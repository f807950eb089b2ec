-- uses: repeat_rate_by_state
WITH states AS (
    SELECT
        *,
        nullif(sum(customers) OVER () - customers, 0) AS others,
        sum(repeat_customers) OVER () - repeat_customers AS other_repeaters,
        sum(repeat_customers) OVER () / sum(customers) OVER () AS pooled
    FROM repeat_rate_by_state
    WHERE first_order_state IS NOT NULL
)
SELECT
    first_order_state,
    customers,
    repeat_rate,
    other_repeaters / others AS other_rate,
    (repeat_rate - other_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / customers + 1 / others)), 0) AS z_score,
    coalesce(customers >= 1000 AND abs(z_score) > 1.96, false) AS significant
FROM states
