-- Batch 1 inserted under its key, or nothing when a key repeats.
SELECT record_hash, batch_id, updated_at, payment_status FROM ride_updates
WHERE batch_id = 1
  AND (SELECT COUNT(*) - COUNT(DISTINCT record_hash) FROM ride_updates WHERE batch_id = 1) = 0
