-- Green trips of October 2019 in five distance bands.
WITH period AS (
    SELECT trip_distance FROM green_trips_raw
    WHERE CAST(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) AS DATE) >= DATE '2019-10-01'
      AND CAST(TRY_CAST(lpep_dropoff_datetime AS TIMESTAMP) AS DATE) < DATE '2019-11-01'
), bands(band) AS (
    VALUES ('up_to_1'), ('1_to_3'), ('3_to_7'), ('7_to_10'), ('over_10')
), counted AS (
    SELECT CASE WHEN trip_distance <= 1 THEN 'up_to_1'
                WHEN trip_distance <= 3 THEN '1_to_3'
                WHEN trip_distance <= 7 THEN '3_to_7'
                WHEN trip_distance <= 10 THEN '7_to_10'
                WHEN trip_distance > 10 THEN 'over_10' END AS band,
           COUNT(*) AS n
    FROM period GROUP BY 1
)
SELECT b.band, CAST(COALESCE(c.n, 0) AS BIGINT) AS trips
FROM bands b LEFT JOIN counted c ON b.band = c.band
