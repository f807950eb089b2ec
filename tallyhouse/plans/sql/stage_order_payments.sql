SELECT md5(order_id || '-' || payment_sequential) AS surrogate_key, *
FROM raw_order_payments
