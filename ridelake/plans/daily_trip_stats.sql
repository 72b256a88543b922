-- Per dropoff day: trips, largest total amount, largest passenger count.
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips,
       MAX(total_amount) AS max_total_amount, MAX(passenger_count) AS max_passenger_count
FROM yellow_trips_raw GROUP BY 1
