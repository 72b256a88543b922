-- Rows per service and source-file year.
WITH files AS (
    SELECT 'yellow' AS service, regexp_extract(filename, '^yellow_tripdata_(\d{4})', 1) AS year FROM yellow_trips_raw
    UNION ALL SELECT 'green', regexp_extract(filename, '^green_tripdata_(\d{4})', 1) FROM green_trips_raw
    UNION ALL SELECT 'fhv', regexp_extract(filename, '^fhv_tripdata_(\d{4})', 1) FROM fhv_trips_raw
)
SELECT service, CAST(year AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS rows
FROM files WHERE year <> '' GROUP BY 1, 2
