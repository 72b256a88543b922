-- Destination of two cursor loads: each distinct record once.
SELECT trip_pickup_date_time, trip_dropoff_date_time, vendor_name, fare_amt, total_amt, trip_distance
FROM @api_incremental_records@
