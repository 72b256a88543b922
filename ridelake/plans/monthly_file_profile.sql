-- Counts and bounds of every column in each monthly file. Numbers and times keep their value as text.
WITH cells AS (
    SELECT 'yellow' AS service, filename, column_name, value
    FROM (SELECT filename, CAST(COLUMNS(* EXCLUDE (filename)) AS VARCHAR) FROM yellow_trips_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (filename))))
    UNION ALL
    SELECT 'green' AS service, filename, column_name, value
    FROM (SELECT filename, CAST(COLUMNS(* EXCLUDE (filename)) AS VARCHAR) FROM green_trips_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (filename))))
    UNION ALL
    SELECT 'fhv' AS service, filename, column_name, value
    FROM (SELECT filename, CAST(COLUMNS(* EXCLUDE (filename)) AS VARCHAR) FROM fhv_trips_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (filename))))
), kinds AS (
    SELECT *, column_name ILIKE '%datetime' AS is_time,
           column_name IN ('store_and_fwd_flag', 'dispatching_base_num', 'Affiliated_base_number') AS is_text
    FROM cells
), typed AS (
    SELECT *, CASE WHEN NOT is_time AND NOT is_text THEN CAST(value AS DOUBLE) + 0.0 END AS number,
           CASE WHEN is_time THEN TRY_CAST(value AS TIMESTAMP) END AS moment
    FROM kinds
)
SELECT service, filename, column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(value) AS null_count,
       CASE WHEN bool_or(is_time OR is_text) THEN COUNT(DISTINCT value) ELSE COUNT(DISTINCT number) END AS distinct_count,
       MIN(number) AS min_number, MAX(number) AS max_number, MIN(moment) AS min_time, MAX(moment) AS max_time
FROM typed
GROUP BY service, filename, column_name
