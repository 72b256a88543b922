-- Records served by the paged API with a few fields as text and numbers.
SELECT page, record_index, rec->>'vendor_name' AS vendor_name,
       rec->>'Trip_Pickup_DateTime' AS Trip_Pickup_DateTime,
       rec->>'Trip_Dropoff_DateTime' AS Trip_Dropoff_DateTime,
       CASE WHEN json_type(rec, '$.Fare_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Fare_Amt' AS DOUBLE) WHEN json_type(rec, '$.Fare_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Fare_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Fare_Amt') AS DOUBLE) END AS Fare_Amt,
       CASE WHEN json_type(rec, '$.Total_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Total_Amt' AS DOUBLE) WHEN json_type(rec, '$.Total_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Total_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Total_Amt') AS DOUBLE) END AS Total_Amt
FROM @api_page_records@
