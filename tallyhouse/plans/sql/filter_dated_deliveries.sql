-- uses: filter_status
SELECT * FROM filter_status WHERE order_delivered_customer_date IS NOT NULL
