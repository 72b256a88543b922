-- Ten largest distinct tips from one pickup zone in October 2019.
SELECT DISTINCT t.tip_amount, zpu.zone AS pickup_loc, zdo.zone AS dropoff_loc
FROM green_trips_raw t
JOIN zone_lookup zpu ON t.PULocationID = zpu.locationid
JOIN zone_lookup zdo ON t.DOLocationID = zdo.locationid
WHERE zpu.zone = 'Kestrel Park North'
  AND CAST(date_trunc('month', TRY_CAST(t.lpep_pickup_datetime AS TIMESTAMP)) AS DATE) = DATE '2019-10-01'
ORDER BY tip_amount DESC NULLS LAST, dropoff_loc ASC
LIMIT 10
