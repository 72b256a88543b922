-- Trips per service and pickup month.
WITH pickups AS (
    SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup FROM yellow_trips_raw
    UNION ALL SELECT 'green', TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) FROM green_trips_raw
    UNION ALL SELECT 'fhv', CAST(pickup_datetime AS TIMESTAMP) FROM fhv_trips_raw
)
SELECT service, CAST(date_trunc('month', pickup) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS trips
FROM pickups GROUP BY 1, 2
