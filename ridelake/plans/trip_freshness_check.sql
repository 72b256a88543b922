-- Newest pickup per raw source and its age at 2022-01-01 00:00:00.
WITH newest AS (
    SELECT 'yellow' AS service, MAX(CAST(tpep_pickup_datetime AS TIMESTAMP)) AS newest FROM yellow_trips_raw
    UNION ALL
    SELECT 'green', MAX(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) FROM green_trips_raw
)
SELECT service, newest,
       CAST(date_diff('second', newest, TIMESTAMP '2022-01-01 00:00:00') AS BIGINT) AS age_seconds,
       CASE WHEN date_diff('second', newest, TIMESTAMP '2022-01-01 00:00:00') > 21600
            THEN 'error' ELSE 'pass' END AS status
FROM newest
