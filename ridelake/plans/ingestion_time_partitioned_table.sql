-- Two loads of all green rows, on two load days.
SELECT DATE '2021-02-01' AS load_date, CAST(COUNT(*) AS BIGINT) AS rows FROM green_trips_raw
UNION ALL
SELECT DATE '2021-02-02', CAST(COUNT(*) AS BIGINT) FROM green_trips_raw
