-- Trips kept without a pickup zone; dropoff zone required; zone 142 deleted.
WITH zones AS (SELECT * FROM zone_lookup WHERE locationid IS DISTINCT FROM 142)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       COALESCE(zpu.borough, '') || ' | ' || COALESCE(zpu.zone, '') AS pickup_loc,
       COALESCE(zdo.borough, '') || ' | ' || COALESCE(zdo.zone, '') AS dropoff_loc
FROM yellow_trips_raw t
LEFT JOIN zones zpu ON t.PULocationID = zpu.locationid
JOIN zones zdo ON t.DOLocationID = zdo.locationid
