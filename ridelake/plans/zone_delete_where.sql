-- Zones left after deleting the rows where locationid = 142.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, service_zone
FROM zone_lookup WHERE NOT COALESCE(locationid = 142, FALSE)
