-- Trips of both services whose two zones are known, with the names of these zones.
WITH trips AS (
    SELECT 'Green' AS service_type, * FROM {green_trips_staging}
    UNION ALL
    SELECT 'Yellow' AS service_type, * FROM {yellow_trips_staging}
), zones AS (
    SELECT locationid, borough, zone FROM {zone_dimension} WHERE borough IS DISTINCT FROM 'Unknown'
)
SELECT trips.*, pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
FROM trips
JOIN zones AS pickup ON trips.pickup_locationid = pickup.locationid
JOIN zones AS dropoff ON trips.dropoff_locationid = dropoff.locationid
