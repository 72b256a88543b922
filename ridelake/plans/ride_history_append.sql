-- Every distinct version of each ride, its first batch, copies and current flag.
WITH versions AS (
    SELECT record_hash, vendor_name, time, coordinates, passengers, payment_status, updated_at,
           MIN(batch_id) AS first_batch_id, COUNT(*) AS copies, MAX(batch_id) AS last_batch
    FROM ride_updates GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_hash
        ORDER BY updated_at DESC, last_batch DESC, payment_status ASC NULLS LAST,
                 COALESCE(len(passengers), 0) ASC, vendor_name ASC NULLS FIRST) AS rn
    FROM versions
)
SELECT record_hash, updated_at, payment_status, CAST(first_batch_id AS BIGINT) AS first_batch_id,
       CAST(copies AS BIGINT) AS copies, rn = 1 AS is_current
FROM ranked
