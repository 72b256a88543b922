-- Logical bytes read for two 64-bit columns.
SELECT 'PULocationID' AS column_name, CAST(COUNT(PULocationID) AS BIGINT) AS non_null,
       CAST(8 * COUNT(PULocationID) AS BIGINT) AS logical_bytes FROM yellow_trips_raw
UNION ALL
SELECT 'DOLocationID', CAST(COUNT(DOLocationID) AS BIGINT), CAST(8 * COUNT(DOLocationID) AS BIGINT)
FROM yellow_trips_raw
