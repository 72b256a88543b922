-- Dropoff time and vendor of trips dropped off in January 2019.
SELECT tpep_dropoff_datetime, VendorID FROM yellow_trips_raw
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-01-31'
