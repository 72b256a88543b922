-- Rows per load id after loads load_1, load_2 and load_1 again.
SELECT 'load_1' AS _load_id, CAST(COUNT(*) AS BIGINT) AS rows FROM @api_records_normalize@
UNION ALL
SELECT 'load_2', CAST(COUNT(*) AS BIGINT) FROM @api_records_normalize@
