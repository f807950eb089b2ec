-- uses: category_revenue_and_volume, seller_performance, join_delivered
WITH marts(mart, reported) AS (
    SELECT 'category_revenue_and_volume', sum(total_revenue::DECIMAL(24, 6)) FROM category_revenue_and_volume
    UNION ALL SELECT 'seller_performance', sum(total_revenue::DECIMAL(24, 6)) FROM seller_performance
),
compared AS (
    SELECT
        mart,
        coalesce(reported, 0) AS reported,
        (SELECT coalesce(round(sum(price::DECIMAL(24, 6)), 2), 0) FROM join_delivered) AS delivered
    FROM marts
)
SELECT
    mart,
    delivered::DOUBLE AS source_revenue,
    reported::DOUBLE AS mart_revenue,
    (reported - delivered)::DOUBLE AS difference,
    reported = delivered AS reconciled
FROM compared
