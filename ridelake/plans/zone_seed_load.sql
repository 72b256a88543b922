-- Typed zone seed, copied row for row.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, service_zone FROM zone_lookup
