-- Zones, with the service zone of the outer boroughs named for its cabs.
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM {zone_lookup}
