-- Yellow trips with their dropoff date (the partition column).
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, total_amount, filename, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_trips_raw
