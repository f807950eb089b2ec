SELECT * FROM raw_order_reviews
