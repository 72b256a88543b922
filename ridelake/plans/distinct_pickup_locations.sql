-- Distinct non-null pickup zone ids.
SELECT CAST(COUNT(DISTINCT PULocationID) AS BIGINT) AS locations FROM yellow_trips_raw
