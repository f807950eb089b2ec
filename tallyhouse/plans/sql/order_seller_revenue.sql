SELECT order_id, seller_id, count(*) AS line_count, sum(price::DECIMAL(24, 6))::DOUBLE AS revenue
FROM raw_order_items
GROUP BY ALL
