-- Raw (service, vendor, pickup) keys held by several rows.
WITH y AS (
    SELECT 'yellow' AS service, CAST(VendorID AS BIGINT) AS vendorid,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, COUNT(*) AS copies
    FROM yellow_trips_raw WHERE VendorID IS NOT NULL
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, filename
), g AS (
    SELECT 'green' AS service,
           CASE WHEN VendorID % 1 = 0 THEN TRY_CAST(VendorID AS BIGINT) END AS vendorid,
           TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, COUNT(*) AS copies
    FROM green_trips_raw WHERE VendorID IS NOT NULL
    GROUP BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, filename
)
SELECT service, vendorid, pickup_datetime, CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM (SELECT * FROM y UNION ALL SELECT * FROM g)
GROUP BY 1, 2, 3
HAVING SUM(copies) > 1
