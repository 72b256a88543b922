-- Staged trips per service and payment code outside 1 to 6.
WITH staged AS (
    SELECT payment_type, 'Green' AS service_type FROM @green_trips_staging@
    UNION ALL
    SELECT payment_type, 'Yellow' AS service_type FROM @yellow_trips_staging@
)
SELECT service_type, payment_type, CAST(COUNT(*) AS BIGINT) AS rows
FROM staged
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2
