-- Staged trips whose pickup or dropoff zone id is missing from the seed.
WITH staged AS (
    SELECT *, 'Green' AS service_type FROM @green_trips_staging@
    UNION ALL BY NAME
    SELECT *, 'Yellow' AS service_type FROM @yellow_trips_staging@
)
SELECT service_type, tripid, 'pickup_locationid' AS column_name, pickup_locationid AS locationid
FROM staged
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
UNION ALL
SELECT service_type, tripid, 'dropoff_locationid' AS column_name, dropoff_locationid AS locationid
FROM staged
WHERE dropoff_locationid IS NOT NULL
  AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
