-- Earliest dropoff among the incrementally loaded records.
SELECT MIN(trip_dropoff_date_time) AS earliest FROM @api_incremental_records@
