-- Every zone with the trips picked up in it; zone 142 deleted.
WITH zones AS (SELECT * FROM zone_lookup WHERE locationid IS DISTINCT FROM 142)
SELECT z.locationid, z.borough || ' | ' || z.zone AS pickup_loc,
       t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount
FROM yellow_trips_raw t
RIGHT JOIN zones z ON t.PULocationID = z.locationid
