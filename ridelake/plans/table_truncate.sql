-- The emptied zones table.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, service_zone
FROM zone_lookup WHERE FALSE
