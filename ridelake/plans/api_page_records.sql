-- Records served by the paged API: pages 1, 2, ... before the first missing or empty page.
WITH served AS (
    SELECT page, body FROM api_trip_pages WHERE page >= 1 AND json_array_length(body) > 0
), candidates AS (
    SELECT page + 1 AS c FROM served UNION ALL SELECT 1
), stop AS (
    SELECT MIN(c) AS s FROM candidates WHERE c NOT IN (SELECT page FROM served)
), pages AS (
    SELECT page, body FROM served WHERE page < (SELECT s FROM stop)
)
SELECT p.page, CAST(u.i - 1 AS INTEGER) AS record_index, u.rec
FROM pages p, LATERAL (SELECT unnest(CAST(p.body AS JSON[])) AS rec,
                              generate_subscripts(CAST(p.body AS JSON[]), 1) AS i) u
