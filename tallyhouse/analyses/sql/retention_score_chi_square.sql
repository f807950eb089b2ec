-- uses: first_order_retention
WITH scores AS (
    SELECT first_order_review_score AS score, count(*) FILTER (reordered) AS back, count(*) - back AS gone
    FROM first_order_retention
    WHERE customer_unique_id IS NOT NULL AND first_order_review_score BETWEEN 1 AND 5
    GROUP BY score
),
cells AS (
    SELECT
        *,
        sum(observed) OVER (PARTITION BY score) * sum(observed) OVER (PARTITION BY outcome) / sum(observed) OVER ()
            AS expected
    FROM (UNPIVOT scores ON back, gone INTO NAME outcome VALUE observed)
)
SELECT
    coalesce(sum(observed), 0)::BIGINT AS customers,
    if(count(DISTINCT score) > 1 AND min(expected) > 0, sum(pow(observed - expected, 2) / nullif(expected, 0)), NULL)
        AS chi_square,
    if(chi_square IS NOT NULL, count(DISTINCT score) - 1, NULL) AS degrees_of_freedom,
    sqrt(chi_square / customers) AS cramers_v
FROM cells
