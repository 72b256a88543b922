-- Rides that start in each cell of a hundredth of a degree.
SELECT CAST(floor(coordinates."start".lon * 100) AS BIGINT) AS lon_cell,
       CAST(floor(coordinates."start".lat * 100) AS BIGINT) AS lat_cell, COUNT(DISTINCT record_hash) AS rides
FROM ride_updates
WHERE coordinates."start".lon IS NOT NULL AND coordinates."start".lat IS NOT NULL
GROUP BY ALL
