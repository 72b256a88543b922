-- Periods in which each ride held a payment status; equal neighbours are one period.
WITH moments AS (
    SELECT record_hash, updated_at, payment_status
    FROM ride_updates
    QUALIFY row_number() OVER (PARTITION BY record_hash, updated_at
                               ORDER BY batch_id DESC, payment_status ASC NULLS LAST) = 1
), marked AS (
    SELECT *, row_number() OVER w = 1 OR payment_status IS DISTINCT FROM lag(payment_status) OVER w AS starts
    FROM moments
    WINDOW w AS (PARTITION BY record_hash ORDER BY updated_at)
)
SELECT record_hash, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY record_hash ORDER BY updated_at) AS valid_to, payment_status
FROM marked
WHERE starts
