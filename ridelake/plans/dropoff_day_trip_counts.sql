-- Yellow trips per dropoff calendar day.
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips
FROM yellow_trips_raw GROUP BY 1
