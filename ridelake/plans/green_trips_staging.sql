-- Staged green trips: one row per (vendor, pickup time), typed and keyed.
WITH kept AS (
    SELECT *, TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) AS _pickup_ts
    FROM green_trips_raw
    WHERE VendorID IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, _pickup_ts
        ORDER BY PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
                 payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST,
                 trip_distance ASC NULLS LAST, VendorID ASC NULLS LAST,
                 lpep_pickup_datetime ASC NULLS LAST, lpep_dropoff_datetime ASC NULLS LAST,
                 store_and_fwd_flag ASC NULLS LAST, RatecodeID ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
                 tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
                 improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
                 trip_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 filename ASC NULLS LAST) AS rn
    FROM kept
), typed AS (
    SELECT
        CASE WHEN VendorID % 1 = 0 THEN TRY_CAST(VendorID AS BIGINT) END AS vendorid,
        CASE WHEN RatecodeID % 1 = 0 THEN TRY_CAST(RatecodeID AS BIGINT) END AS ratecodeid,
        CAST(PULocationID AS BIGINT) AS pickup_locationid,
        CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
        _pickup_ts AS pickup_datetime,
        TRY_CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
        store_and_fwd_flag,
        CASE WHEN passenger_count % 1 = 0 THEN TRY_CAST(passenger_count AS BIGINT) END AS passenger_count,
        TRY_CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
        CASE WHEN trip_type % 1 = 0 THEN TRY_CAST(trip_type AS BIGINT) END AS trip_type,
        TRY_CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
        TRY_CAST(extra AS DECIMAL(38,9)) AS extra,
        TRY_CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
        TRY_CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
        TRY_CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
        TRY_CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
        TRY_CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
        TRY_CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
        COALESCE(CASE WHEN payment_type % 1 = 0 THEN TRY_CAST(payment_type AS BIGINT) END, 0) AS payment_type
    FROM ranked
    WHERE rn = 1
)
SELECT
    md5(CAST(vendorid AS VARCHAR) || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
    vendorid, ratecodeid, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime,
    store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        ELSE 'EMPTY' END AS payment_type_description
FROM typed
