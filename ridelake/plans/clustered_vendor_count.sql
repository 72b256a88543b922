-- Vendor 1 trips with pickups from 2019-06-01 to 2020-12-31.
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM yellow_trips_raw
WHERE VendorID = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
