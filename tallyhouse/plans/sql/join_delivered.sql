-- uses: filter_status
SELECT * FROM raw_order_items SEMI JOIN filter_status USING (order_id)
