-- Partitions that each grain of the pickup time makes; more than 4000 are refused.
WITH parts AS (
    SELECT grain, date_trunc(grain, tpep_pickup_datetime) AS part, COUNT(*) AS n
    FROM yellow_trips_raw, (VALUES ('hour'), ('day'), ('month'), ('year')) g(grain)
    GROUP BY ALL
)
SELECT grain, COUNT(*) AS partitions, CAST(MAX(n) AS BIGINT) AS largest_partition_rows,
       CASE WHEN COUNT(*) > 4000 THEN 'refused' ELSE 'written' END AS status
FROM parts
GROUP BY grain
