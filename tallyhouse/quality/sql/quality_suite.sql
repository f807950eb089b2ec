-- uses: staging_quality_suite, mart_quality_suite
SELECT * FROM staging_quality_suite
UNION ALL
SELECT * FROM mart_quality_suite
