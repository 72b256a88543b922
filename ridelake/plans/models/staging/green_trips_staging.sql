-- Green trips with a vendor, one for each vendor and pickup time, with whole codes and exact amounts.
-- The order covers all columns, so the trip that stays never depends on how the rows lie.
WITH ranked AS (
    SELECT *, try_cast(lpep_pickup_datetime AS TIMESTAMP_NTZ) AS pickup_datetime, row_number() OVER (
        PARTITION BY VendorID, try_cast(lpep_pickup_datetime AS TIMESTAMP_NTZ)
        ORDER BY PULocationID NULLS LAST, DOLocationID NULLS LAST, payment_type NULLS LAST,
                 fare_amount NULLS LAST, trip_distance NULLS LAST, VendorID NULLS LAST,
                 lpep_pickup_datetime NULLS LAST, lpep_dropoff_datetime NULLS LAST,
                 store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST, passenger_count NULLS LAST,
                 extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
                 ehail_fee NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST,
                 trip_type NULLS LAST, congestion_surcharge NULLS LAST, filename NULLS LAST) AS place
    FROM {green_trips_raw}
    WHERE VendorID IS NOT NULL
), typed AS (
    SELECT trip_key(whole_number(VendorID), pickup_datetime) AS tripid, whole_number(VendorID) AS vendorid,
           whole_number(RatecodeID) AS ratecodeid, PULocationID AS pickup_locationid,
           DOLocationID AS dropoff_locationid, pickup_datetime,
           try_cast(lpep_dropoff_datetime AS TIMESTAMP_NTZ) AS dropoff_datetime, store_and_fwd_flag,
           whole_number(passenger_count) AS passenger_count,
           try_cast(trip_distance AS DECIMAL(38, 9)) AS trip_distance, whole_number(trip_type) AS trip_type,
           try_cast(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
           try_cast(extra AS DECIMAL(38, 9)) AS extra,
           try_cast(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
           try_cast(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
           try_cast(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
           try_cast(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
           try_cast(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
           try_cast(total_amount AS DECIMAL(38, 9)) AS total_amount,
           coalesce(whole_number(payment_type), 0) AS payment_type
    FROM ranked
    WHERE place = 1
)
SELECT *, payment_type_description(payment_type) AS payment_type_description
FROM typed
WHERE :test_rows IS NULL OR tripid IN (SELECT tripid FROM typed ORDER BY tripid LIMIT coalesce(:test_rows, 1))
