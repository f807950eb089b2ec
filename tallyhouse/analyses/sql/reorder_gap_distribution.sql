-- uses: time_between_orders
SELECT
    count(*) AS repeat_customers,
    min(days_between_orders) AS min_days,
    quantile_cont(days_between_orders, 0.25) AS p25_days,
    quantile_cont(days_between_orders, 0.5) AS median_days,
    quantile_cont(days_between_orders, 0.75) AS p75_days,
    max(days_between_orders) AS max_days,
    avg(days_between_orders) AS mean_days
FROM time_between_orders
