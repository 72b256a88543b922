-- Per dropoff day and dropoff zone id.
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, DOLocationID, CAST(COUNT(*) AS BIGINT) AS trips,
       MAX(total_amount) AS max_total_amount, MAX(passenger_count) AS max_passenger_count
FROM yellow_trips_raw GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
