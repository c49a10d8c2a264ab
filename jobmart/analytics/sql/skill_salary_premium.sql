-- The geometric mean of pay relative to a posting's region and occupation, per skill.
WITH paid AS (
    SELECT snapshot_id, general_id,
        salaryvalue / exp(avg(ln(salaryvalue)) OVER (PARTITION BY region_code, idesco_level_5))
            AS relative_pay
    FROM fact_postings
    WHERE idesco_level_5 <> '' AND isfinite(salaryvalue) AND salaryvalue > 0
)
SELECT idescoskill_level_3, count(*) AS n_postings, geomean(relative_pay) AS premium
FROM fact_skills JOIN paid USING (snapshot_id, general_id)
GROUP BY idescoskill_level_3
