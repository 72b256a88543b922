-- The 100 dropoff days with the most yellow trips.
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips
FROM yellow_trips_raw GROUP BY 1 ORDER BY trips DESC, day ASC LIMIT 100
