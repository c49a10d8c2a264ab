-- Postings and mean pay for every subset of the four terms of employment.
SELECT grouping(idcontract, ideducational_level, idexperience, idworking_hours)::INT AS rolled_up,
    idcontract, ideducational_level, idexperience, idworking_hours, count(*) AS n_postings,
    avg(CASE WHEN isfinite(salaryvalue) AND salaryvalue > 0 THEN salaryvalue END) AS mean_salary
FROM fact_postings
GROUP BY CUBE (idcontract, ideducational_level, idexperience, idworking_hours)
HAVING count(*) > 0
