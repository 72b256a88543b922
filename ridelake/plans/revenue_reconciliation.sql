-- Mart and fact money totals per service agree.
WITH fact AS (SELECT * FROM @trip_fact_build@), mart AS (SELECT * FROM @monthly_zone_revenue@),
f AS (
    SELECT service_type, column_name, CAST(COALESCE(SUM(v), 0) AS DECIMAL(38,9)) AS fact_total
    FROM fact UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
        improvement_surcharge, total_amount))
    GROUP BY 1, 2
), m AS (
    SELECT service_type,
           CASE column_name WHEN 'revenue_monthly_fare' THEN 'fare_amount'
                ELSE replace(column_name, 'revenue_monthly_', '') END AS column_name,
           CAST(COALESCE(SUM(v), 0) AS DECIMAL(38,9)) AS mart_total
    FROM mart UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        revenue_monthly_fare, revenue_monthly_extra, revenue_monthly_mta_tax,
        revenue_monthly_tip_amount, revenue_monthly_tolls_amount, revenue_monthly_ehail_fee,
        revenue_monthly_improvement_surcharge, revenue_monthly_total_amount))
    GROUP BY 1, 2
)
SELECT COALESCE(f.service_type, m.service_type) AS service_type,
       COALESCE(f.column_name, m.column_name) AS column_name, f.fact_total, m.mart_total,
       f.fact_total IS NOT DISTINCT FROM m.mart_total AS matches
FROM f FULL OUTER JOIN m ON f.service_type = m.service_type AND f.column_name = m.column_name
