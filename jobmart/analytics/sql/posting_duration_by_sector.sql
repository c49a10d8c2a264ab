-- Days online per macro-sector.
WITH measured AS (
    SELECT idmacro_sector,
        CASE WHEN expire_date >= grab_date THEN expire_date - grab_date END AS days
    FROM fact_postings LEFT JOIN dim_sector USING (idsector)
)
SELECT idmacro_sector, count(*) AS n_postings, count(days) AS n_measured, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM measured
GROUP BY ALL
