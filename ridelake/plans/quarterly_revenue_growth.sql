-- Revenue per service and quarter with its growth over the same quarter of the year before.
WITH totals AS (
    SELECT service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter,
           CAST(SUM(total_amount) AS DECIMAL(38,9)) AS revenue
    FROM @trip_fact_build@
    GROUP BY ALL
)
SELECT t.service_type, t.quarter, t.revenue, b.revenue AS revenue_year_before,
       CASE WHEN b.revenue <> 0 THEN CAST(t.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM totals t
LEFT JOIN totals b ON b.service_type = t.service_type AND b.quarter + INTERVAL 1 YEAR = t.quarter
