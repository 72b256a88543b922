-- For-hire trips under the standard column names; zone ids that are no whole numbers are NULL.
SELECT dispatching_base_num, Affiliated_base_number AS affiliated_base_number, pickup_datetime,
       dropOff_datetime AS dropoff_datetime,
       CASE WHEN PUlocationID = floor(PUlocationID) THEN TRY_CAST(PUlocationID AS BIGINT) END AS pickup_locationid,
       CASE WHEN DOlocationID = floor(DOlocationID) THEN TRY_CAST(DOlocationID AS BIGINT) END AS dropoff_locationid,
       CASE WHEN SR_Flag = floor(SR_Flag) THEN TRY_CAST(SR_Flag AS BIGINT) END AS sr_flag
FROM fhv_trips_raw
