-- Yellow trips with their pickup date (the partition column).
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, total_amount, filename, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM yellow_trips_raw
