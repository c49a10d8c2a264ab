-- The null, stored and dangling codes of each snapshot, per dimension.
WITH codes AS (
    SELECT snapshot_id, dim_table, dim_key
    FROM fact_postings, LATERAL (VALUES
        ('dim_geography', idcity),
        ('dim_contract', idcontract),
        ('dim_education', ideducational_level),
        ('dim_sector', idsector),
        ('dim_experience', idexperience),
        ('dim_working_hours', idworking_hours),
        ('dim_salary', idsalary),
        ('dim_esco_occupation', idesco_level_5),
        ('dim_cp2021', cp2021_id_level_5),
        ('dim_source', source)
    ) AS entry(dim_table, dim_key)
    UNION ALL
    SELECT snapshot_id, 'dim_esco_skill', idescoskill_level_3 FROM fact_skills
), stored AS (
    SELECT dim_table, dim_key FROM dim_lookups
    WHERE dim_table NOT IN ('dim_geography', 'dim_sector', 'dim_esco_occupation', 'dim_esco_skill')
    UNION ALL SELECT 'dim_geography', idcity FROM dim_geography
    UNION ALL SELECT 'dim_sector', idsector FROM dim_sector
    UNION ALL SELECT 'dim_esco_occupation', idesco_level_5 FROM dim_esco_occupation
    UNION ALL SELECT 'dim_esco_skill', idescoskill_level_3 FROM dim_esco_skill
)
SELECT snapshot_id, c.dim_table, count(*) AS n_rows, count(*) FILTER (c.dim_key IS NULL) AS n_null,
    count(s.dim_key) AS n_matched, n_rows - n_null - n_matched AS n_dangling
FROM codes c LEFT JOIN stored s ON s.dim_table = c.dim_table AND s.dim_key = c.dim_key
GROUP BY snapshot_id, c.dim_table
