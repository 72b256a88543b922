-- The eleven declared data tests with failure counts, severity and status.
WITH g AS (SELECT * FROM @green_trips_staging@),
y AS (SELECT * FROM @yellow_trips_staging@),
z AS (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL),
counts AS (
    SELECT 'green_trips_staging' AS model, 'tripid' AS column_name, 'unique' AS test,
           (SELECT COUNT(*) FROM (SELECT tripid FROM g WHERE tripid IS NOT NULL GROUP BY tripid HAVING COUNT(*) > 1)) AS failures, 'warn' AS severity
    UNION ALL SELECT 'green_trips_staging', 'tripid', 'not_null', (SELECT COUNT(*) FROM g WHERE tripid IS NULL), 'warn'
    UNION ALL SELECT 'green_trips_staging', 'pickup_locationid', 'relationships',
           (SELECT COUNT(*) FROM g WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM z)), 'warn'
    UNION ALL SELECT 'green_trips_staging', 'dropoff_locationid', 'relationships',
           (SELECT COUNT(*) FROM g WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM z)), 'error'
    UNION ALL SELECT 'green_trips_staging', 'payment_type', 'accepted_values',
           (SELECT COUNT(DISTINCT payment_type) FROM g WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'
    UNION ALL SELECT 'yellow_trips_staging', 'tripid', 'unique',
           (SELECT COUNT(*) FROM (SELECT tripid FROM y WHERE tripid IS NOT NULL GROUP BY tripid HAVING COUNT(*) > 1)), 'warn'
    UNION ALL SELECT 'yellow_trips_staging', 'tripid', 'not_null', (SELECT COUNT(*) FROM y WHERE tripid IS NULL), 'warn'
    UNION ALL SELECT 'yellow_trips_staging', 'pickup_locationid', 'relationships',
           (SELECT COUNT(*) FROM y WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM z)), 'warn'
    UNION ALL SELECT 'yellow_trips_staging', 'dropoff_locationid', 'relationships',
           (SELECT COUNT(*) FROM y WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM z)), 'warn'
    UNION ALL SELECT 'yellow_trips_staging', 'payment_type', 'accepted_values',
           (SELECT COUNT(DISTINCT payment_type) FROM y WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null',
           (SELECT COUNT(*) FROM @monthly_zone_revenue@ WHERE revenue_monthly_total_amount IS NULL), 'error'
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
