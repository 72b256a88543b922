-- Distinct vendors with pickups from 2019-06-01 to 2019-06-30.
SELECT DISTINCT VendorID FROM yellow_trips_raw
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
