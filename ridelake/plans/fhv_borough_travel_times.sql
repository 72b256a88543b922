-- Median and 90th percentile of for-hire travel seconds per pickup month and pair of boroughs.
WITH known AS (SELECT locationid, borough FROM zone_lookup WHERE borough <> 'Unknown'),
times AS (
    SELECT CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS pickup_month, p.borough AS pickup_borough,
           d.borough AS dropoff_borough,
           (epoch_us(t.dropoff_datetime) - epoch_us(t.pickup_datetime)) / 1e6 AS seconds
    FROM @fhv_trips_staging@ t
    JOIN known p ON t.pickup_locationid = p.locationid
    JOIN known d ON t.dropoff_locationid = d.locationid
    WHERE t.dropoff_datetime IS NOT NULL
)
SELECT pickup_month, pickup_borough, dropoff_borough, COUNT(*) AS trips,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM times
GROUP BY ALL
