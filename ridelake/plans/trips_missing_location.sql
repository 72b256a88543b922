-- Trips with a missing pickup or dropoff id.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips_raw WHERE PULocationID IS NULL OR DOLocationID IS NULL
