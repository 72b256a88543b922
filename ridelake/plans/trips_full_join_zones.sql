-- Full outer match of trips and pickup zones; zone 142 deleted.
WITH zones AS (SELECT * FROM zone_lookup WHERE locationid IS DISTINCT FROM 142)
SELECT t.PULocationID, t.tpep_pickup_datetime, t.total_amount, z.locationid,
       z.borough || ' | ' || z.zone AS pickup_loc
FROM yellow_trips_raw t
FULL OUTER JOIN zones z ON t.PULocationID = z.locationid
