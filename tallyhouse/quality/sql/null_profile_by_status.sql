WITH counts AS (
    SELECT order_status, count(*) AS row_count, count(*) - count(COLUMNS('_at$|_date$'))
    FROM raw_orders
    GROUP BY order_status
)
SELECT order_status, column_name, row_count, null_count, null_count / row_count AS null_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (order_status, row_count)) INTO NAME column_name VALUE null_count)
