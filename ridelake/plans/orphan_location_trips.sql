-- Trips whose non-null pickup or dropoff id is not a zone id.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips_raw t
WHERE (PULocationID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.locationid = t.PULocationID))
   OR (DOLocationID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.locationid = t.DOLocationID))
