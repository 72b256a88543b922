-- Yellow trips per pickup zone id.
SELECT PULocationID, CAST(COUNT(*) AS BIGINT) AS trips FROM yellow_trips_raw GROUP BY 1
