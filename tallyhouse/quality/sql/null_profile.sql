-- uses: staging_layer_build
SELECT
    model, column_name, row_count, row_count - non_null AS null_count, null_count / nullif(row_count, 0) AS null_share
FROM staging_layer_build
