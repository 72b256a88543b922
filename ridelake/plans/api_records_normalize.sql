-- Normalized API records of load 'load_1'.
SELECT CASE WHEN json_type(rec, '$.End_Lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'End_Lat' AS DOUBLE) WHEN json_type(rec, '$.End_Lat') = 'VARCHAR' AND regexp_full_match(rec->>'End_Lat', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'End_Lat') AS DOUBLE) END AS end_lat, CASE WHEN json_type(rec, '$.End_Lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'End_Lon' AS DOUBLE) WHEN json_type(rec, '$.End_Lon') = 'VARCHAR' AND regexp_full_match(rec->>'End_Lon', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'End_Lon') AS DOUBLE) END AS end_lon, CASE WHEN json_type(rec, '$.Fare_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Fare_Amt' AS DOUBLE) WHEN json_type(rec, '$.Fare_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Fare_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Fare_Amt') AS DOUBLE) END AS fare_amt,
       CASE WHEN (CASE WHEN json_type(rec, '$.Passenger_Count') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Passenger_Count' AS DOUBLE) WHEN json_type(rec, '$.Passenger_Count') = 'VARCHAR' AND regexp_full_match(rec->>'Passenger_Count', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Passenger_Count') AS DOUBLE) END) % 1 = 0 THEN CAST(CASE WHEN json_type(rec, '$.Passenger_Count') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Passenger_Count' AS DOUBLE) WHEN json_type(rec, '$.Passenger_Count') = 'VARCHAR' AND regexp_full_match(rec->>'Passenger_Count', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Passenger_Count') AS DOUBLE) END AS BIGINT) END AS passenger_count,
       rec->>'Payment_Type' AS payment_type,
       CASE WHEN json_type(rec, '$.Start_Lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Start_Lat' AS DOUBLE) WHEN json_type(rec, '$.Start_Lat') = 'VARCHAR' AND regexp_full_match(rec->>'Start_Lat', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Start_Lat') AS DOUBLE) END AS start_lat, CASE WHEN json_type(rec, '$.Start_Lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Start_Lon' AS DOUBLE) WHEN json_type(rec, '$.Start_Lon') = 'VARCHAR' AND regexp_full_match(rec->>'Start_Lon', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Start_Lon') AS DOUBLE) END AS start_lon, CASE WHEN json_type(rec, '$.Tip_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Tip_Amt' AS DOUBLE) WHEN json_type(rec, '$.Tip_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Tip_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Tip_Amt') AS DOUBLE) END AS tip_amt,
       CASE WHEN json_type(rec, '$.Tolls_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Tolls_Amt' AS DOUBLE) WHEN json_type(rec, '$.Tolls_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Tolls_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Tolls_Amt') AS DOUBLE) END AS tolls_amt, CASE WHEN json_type(rec, '$.Total_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Total_Amt' AS DOUBLE) WHEN json_type(rec, '$.Total_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Total_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Total_Amt') AS DOUBLE) END AS total_amt, CASE WHEN json_type(rec, '$.Trip_Distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Trip_Distance' AS DOUBLE) WHEN json_type(rec, '$.Trip_Distance') = 'VARCHAR' AND regexp_full_match(rec->>'Trip_Distance', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Trip_Distance') AS DOUBLE) END AS trip_distance,
       TRY_CAST(rec->>'Trip_Dropoff_DateTime' AS TIMESTAMP) AS trip_dropoff_date_time,
       TRY_CAST(rec->>'Trip_Pickup_DateTime' AS TIMESTAMP) AS trip_pickup_date_time,
       CASE WHEN json_type(rec, '$.surcharge') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'surcharge' AS DOUBLE) WHEN json_type(rec, '$.surcharge') = 'VARCHAR' AND regexp_full_match(rec->>'surcharge', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'surcharge') AS DOUBLE) END AS surcharge, rec->>'vendor_name' AS vendor_name,
       'load_1' AS _load_id,
       md5('load_1/' || CAST(page AS VARCHAR) || '/' || CAST(record_index AS VARCHAR)) AS _id
FROM @api_page_records@
