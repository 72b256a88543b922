-- Rows per pickup date, largest first.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM yellow_trips_raw GROUP BY 1 ORDER BY rows DESC, pickup_date ASC
