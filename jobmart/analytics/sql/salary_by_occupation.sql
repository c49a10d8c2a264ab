-- The mean and quartiles of usable pay per region and occupation.
WITH paid AS (
    SELECT region_code, idesco_level_4,
        CASE WHEN isfinite(salaryvalue) AND salaryvalue > 0 THEN salaryvalue END AS pay
    FROM fact_postings LEFT JOIN dim_esco_occupation USING (idesco_level_5)
)
SELECT region_code, idesco_level_4, count(*) AS n_postings, count(pay) AS n_salaried,
    avg(pay) AS mean_salary, quantile_cont(pay, 0.25) AS p25_salary,
    quantile_cont(pay, 0.5) AS median_salary, quantile_cont(pay, 0.75) AS p75_salary
FROM paid
GROUP BY ALL
