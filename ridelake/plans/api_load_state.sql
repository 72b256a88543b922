-- Cursor and rows loaded per run; the second run loads nothing.
WITH loaded AS (SELECT * FROM @api_incremental_records@)
SELECT 1 AS run,
       COALESCE(MAX(trip_dropoff_date_time), TIMESTAMP '2009-06-15 00:00:00') AS cursor,
       CAST(COUNT(*) AS BIGINT) AS rows_loaded
FROM loaded
UNION ALL
SELECT 2, COALESCE(MAX(trip_dropoff_date_time), TIMESTAMP '2009-06-15 00:00:00'), CAST(0 AS BIGINT)
FROM loaded
