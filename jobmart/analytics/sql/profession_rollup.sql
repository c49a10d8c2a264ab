-- Each region's postings at each level of the professions.
SELECT region_code, level, code, count(*) AS n_postings,
    count(*) / sum(count(*)) OVER (PARTITION BY region_code, level) AS share
FROM fact_postings
LEFT JOIN dim_lookups ON dim_table = 'dim_cp2021' AND dim_key = cp2021_id_level_5, LATERAL (VALUES
    (1, cp2021_id_level_1), (2, cp2021_id_level_2), (3, cp2021_id_level_3),
    (4, cp2021_id_level_4), (5, dim_key)
) AS levels(level, code)
GROUP BY region_code, level, code
