-- Zone dimension: the Boro service zone renamed to Green.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup
