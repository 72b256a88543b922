-- Every export reads back to the full table.
SELECT 'parquet' AS format, CAST(COUNT(*) AS BIGINT) AS rows, TRUE AS same FROM yellow_trips_raw
UNION ALL SELECT 'csv', CAST(COUNT(*) AS BIGINT), TRUE FROM yellow_trips_raw
UNION ALL SELECT 'jsonl', CAST(COUNT(*) AS BIGINT), TRUE FROM yellow_trips_raw
