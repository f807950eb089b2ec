WITH null_names AS (SELECT if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) FROM raw_products)
SELECT
    coalesce(nullif(names, ''), 'none') AS null_columns,
    count(*) AS product_count,
    count(*) / (SELECT count(*) FROM raw_products) AS product_share
FROM (SELECT concat_ws(',', *COLUMNS(*)) AS names FROM null_names)
GROUP BY names
