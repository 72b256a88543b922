-- Trip keys held by more than one fact row.
SELECT tripid, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(DISTINCT service_type) AS BIGINT) AS services
FROM @trip_fact_build@
GROUP BY tripid
HAVING COUNT(*) > 1
