-- uses: first_order_retention
SELECT
    first_order_review_score,
    count(*) AS customers,
    count(*) FILTER (reordered) AS repeat_customers,
    repeat_customers / customers AS reorder_rate
FROM first_order_retention
GROUP BY first_order_review_score
