-- uses: customer_repeat_rate
SELECT count(*) AS customers, count(*) FILTER (reordered) AS repeat_customers, avg(reordered::INT) AS repeat_rate
FROM customer_repeat_rate
