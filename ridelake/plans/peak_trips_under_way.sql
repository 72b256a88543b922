-- The most trips of a service under way at one moment of each day, and the first such moment.
WITH trips AS (
    SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b
    FROM @trip_fact_build@
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
), days AS (
    SELECT DISTINCT service_type, CAST(a AS DATE) AS day FROM trips
), changes AS (
    SELECT service_type, a AS moment, 1 AS change FROM trips
    UNION ALL SELECT service_type, b, -1 FROM trips
    UNION ALL SELECT service_type, CAST(day AS TIMESTAMP), 0 FROM days
), levels AS (
    SELECT service_type, moment, SUM(SUM(change)) OVER (PARTITION BY service_type ORDER BY moment) AS n
    FROM changes GROUP BY service_type, moment
)
SELECT l.service_type, d.day, CAST(l.n AS BIGINT) AS peak_trips, l.moment AS peak_at
FROM levels l JOIN days d ON l.service_type = d.service_type AND CAST(l.moment AS DATE) = d.day
QUALIFY row_number() OVER (PARTITION BY l.service_type, d.day ORDER BY l.n DESC, l.moment) = 1
