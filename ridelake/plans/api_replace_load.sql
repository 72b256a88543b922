-- After two replacing loads only load_2 remains.
SELECT trip_pickup_date_time, trip_dropoff_date_time, vendor_name, fare_amt, total_amt,
       'load_2' AS _load_id
FROM @api_records_normalize@
