-- Distinct normalized records with a dropoff at or after the initial cursor.
SELECT DISTINCT end_lat, end_lon, fare_amt, passenger_count, payment_type, start_lat, start_lon, tip_amt, tolls_amt, total_amt, trip_distance, trip_dropoff_date_time, trip_pickup_date_time, surcharge, vendor_name
FROM @api_records_normalize@
WHERE trip_dropoff_date_time >= TIMESTAMP '2009-06-15 00:00:00'
