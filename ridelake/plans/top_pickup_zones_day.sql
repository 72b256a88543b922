-- Pickup locations whose green total on 2019-10-18 exceeds 13000.
SELECT z.borough || ' | ' || z.zone AS pickup_loc,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(38,9))) AS DOUBLE) AS sum_total_amount
FROM green_trips_raw t JOIN zone_lookup z ON t.PULocationID = z.locationid
WHERE CAST(TRY_CAST(t.lpep_pickup_datetime AS TIMESTAMP) AS DATE) = DATE '2019-10-18'
GROUP BY 1
HAVING SUM(CAST(t.total_amount AS DECIMAL(38,9))) > 13000
ORDER BY sum_total_amount DESC, pickup_loc ASC
LIMIT 10
