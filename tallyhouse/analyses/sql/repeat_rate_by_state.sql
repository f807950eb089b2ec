-- uses: customer_repeat_rate
WITH states AS (
    SELECT
        first_order_state,
        count(*) AS customers,
        count(*) FILTER (reordered) AS repeat_customers,
        repeat_customers / customers AS repeat_rate
    FROM customer_repeat_rate
    GROUP BY first_order_state
),
ranks AS (
    SELECT first_order_state, rank() OVER (ORDER BY repeat_rate DESC) AS rate_rank
    FROM states
    WHERE first_order_state IS NOT NULL AND customers >= 1000
)
SELECT * FROM states LEFT JOIN ranks USING (first_order_state)
