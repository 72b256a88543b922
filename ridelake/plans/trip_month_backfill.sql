-- Status and rows of each service and month of 2021, by source file month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) t(m)
), services(service) AS (VALUES ('yellow'), ('green')
), src AS (
    SELECT 'yellow' AS service,
           CAST(regexp_extract(filename, '^yellow_tripdata_(\d{4}-\d{2})\.', 1) || '-01' AS DATE) AS month
    FROM yellow_trips_raw WHERE regexp_matches(filename, '^yellow_tripdata_\d{4}-\d{2}\.')
    UNION ALL
    SELECT 'green',
           CAST(regexp_extract(filename, '^green_tripdata_(\d{4}-\d{2})\.', 1) || '-01' AS DATE)
    FROM green_trips_raw WHERE regexp_matches(filename, '^green_tripdata_\d{4}-\d{2}\.')
), counts AS (
    SELECT service, month, COUNT(*) AS n FROM src GROUP BY ALL
)
SELECT s.service, m.month,
       CASE WHEN c.n IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM services s CROSS JOIN months m
LEFT JOIN counts c ON c.service = s.service AND c.month = m.month
