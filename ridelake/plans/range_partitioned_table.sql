-- Rows per pickup zone id range of width 20 over [0, 280); others in the NULL range.
SELECT CAST(CASE WHEN PULocationID >= 0 AND PULocationID < 280
                 THEN 20 * floor(PULocationID / 20) END AS BIGINT) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM yellow_trips_raw GROUP BY 1
