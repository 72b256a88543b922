-- Yellow trips with readable pickup and dropoff locations.
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       zpu.borough || ' / ' || zpu.zone AS pickup_location,
       zdo.borough || ' / ' || zdo.zone AS dropoff_location
FROM yellow_trips_raw t, zone_lookup zpu, zone_lookup zdo
WHERE t.PULocationID = zpu.locationid AND t.DOLocationID = zdo.locationid
