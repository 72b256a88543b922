-- Node statuses of one build: models after an error-level staging test are skipped.
WITH t AS (SELECT * FROM @warehouse_data_tests@),
blocked AS (
    SELECT COUNT(*) FILTER (WHERE status = 'error'
                            AND model IN ('green_trips_staging', 'yellow_trips_staging')) > 0 AS b
    FROM t
)
SELECT 'seed' AS kind, 'zone_seed_load' AS name, 'success' AS status, CAST(NULL AS BIGINT) AS failures
UNION ALL SELECT 'model', 'green_trips_staging', 'success', NULL
UNION ALL SELECT 'model', 'yellow_trips_staging', 'success', NULL
UNION ALL SELECT 'test', model || '.' || column_name || '.' || test, status, failures
          FROM t WHERE model <> 'monthly_zone_revenue'
UNION ALL SELECT 'model', 'zone_dimension', 'success', NULL
UNION ALL SELECT 'model', 'trip_fact_build', CASE WHEN b THEN 'skipped' ELSE 'success' END, NULL FROM blocked
UNION ALL SELECT 'model', 'monthly_zone_revenue', CASE WHEN b THEN 'skipped' ELSE 'success' END, NULL FROM blocked
UNION ALL SELECT 'test', 'monthly_zone_revenue.revenue_monthly_total_amount.not_null',
                 CASE WHEN b THEN 'skipped' ELSE t.status END,
                 CASE WHEN b THEN NULL ELSE t.failures END
          FROM t, blocked WHERE t.model = 'monthly_zone_revenue'
