SELECT md5(order_id || '-' || order_item_id) AS surrogate_key, *
FROM raw_order_items
