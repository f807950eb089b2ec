-- Every order with its place in its person's history. Orders without a customer row belong to the null person.
SELECT
    o.*,
    customer_unique_id,
    customer_state,
    row_number() OVER history AS order_sequence,
    count(*) OVER (PARTITION BY customer_unique_id) AS total_orders,
    date_sub('day', lag(order_purchase_timestamp) OVER history, order_purchase_timestamp) AS days_since_previous
FROM raw_orders AS o
LEFT JOIN raw_customers USING (customer_id)
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
