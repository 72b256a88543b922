-- Fact built from the 100 smallest trip keys of each staging model.
WITH green AS (
    SELECT * FROM @green_trips_staging@ ORDER BY tripid LIMIT 100
), yellow AS (
    SELECT * FROM @yellow_trips_staging@ ORDER BY tripid LIMIT 100
), trips AS (
    SELECT *, 'Green' AS service_type FROM green
    UNION ALL BY NAME
    SELECT *, 'Yellow' AS service_type FROM yellow
), zones AS (
    SELECT * FROM @zone_dimension@ WHERE borough IS DISTINCT FROM 'Unknown'
)
SELECT t.tripid, t.service_type, t.pickup_locationid, t.dropoff_locationid,
       pz.zone AS pickup_zone, dz.zone AS dropoff_zone, t.pickup_datetime, t.total_amount
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid
