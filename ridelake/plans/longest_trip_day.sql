-- Pickup day of the longest green trip.
SELECT CAST(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) AS DATE) AS pickup_day,
       trip_distance AS distance
FROM green_trips_raw
WHERE trip_distance IS NOT NULL
ORDER BY distance DESC, pickup_day ASC NULLS LAST
LIMIT 1
