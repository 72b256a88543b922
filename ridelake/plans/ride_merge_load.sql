-- Current state per ride under the latest-version rule.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_hash
        ORDER BY updated_at DESC, batch_id DESC, payment_status ASC NULLS LAST,
                 COALESCE(len(passengers), 0) ASC, vendor_name ASC NULLS FIRST) AS rn
    FROM ride_updates
)
SELECT record_hash, vendor_name, TRY_CAST(time.pickup AS TIMESTAMP) AS pickup, payment_status,
       updated_at, batch_id, CAST(COALESCE(len(passengers), 0) AS BIGINT) AS n_passengers
FROM ranked WHERE rn = 1
