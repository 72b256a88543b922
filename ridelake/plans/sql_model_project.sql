-- The models of the trip warehouse with what they read, when they are built and their rows.
SELECT 'green_trips_staging' AS model, 'view' AS materialized, 'green_trips_raw' AS reads, 1 AS step,
       (SELECT COUNT(*) FROM @green_trips_staging@) AS rows
UNION ALL SELECT 'yellow_trips_staging', 'view', 'yellow_trips_raw', 1, (SELECT COUNT(*) FROM @yellow_trips_staging@)
UNION ALL SELECT 'zone_dimension', 'table', 'zone_lookup', 1, (SELECT COUNT(*) FROM @zone_dimension@)
UNION ALL SELECT 'trip_fact_build', 'table', 'green_trips_staging, yellow_trips_staging, zone_dimension', 2,
       (SELECT COUNT(*) FROM @trip_fact_build@)
UNION ALL SELECT 'monthly_zone_revenue', 'table', 'trip_fact_build', 3, (SELECT COUNT(*) FROM @monthly_zone_revenue@)
