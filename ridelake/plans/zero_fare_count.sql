-- Yellow trips with a zero fare.
SELECT CAST(COUNT(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS trips FROM yellow_trips_raw
