-- The size of each table after the stored data has been taken over.
WITH lookups(table_name, n_columns) AS (
    VALUES ('dim_contract', 2), ('dim_education', 2), ('dim_experience', 2),
        ('dim_working_hours', 2), ('dim_salary', 2), ('dim_cp2021', 10), ('dim_source', 3)
)
SELECT table_name, n_columns, count(dim_key) AS n_rows
FROM lookups LEFT JOIN dim_lookups ON dim_table = table_name
GROUP BY ALL
UNION ALL SELECT 'fact_postings', 17, count(*) FROM fact_postings
UNION ALL SELECT 'fact_skills', 3, count(*) FROM fact_skills
UNION ALL SELECT 'dim_snapshot', 10, count(*) FROM dim_snapshot
UNION ALL SELECT 'dim_esco_skill', 30, count(*) FROM dim_esco_skill
UNION ALL SELECT 'dim_geography', 10, count(*) FROM dim_geography
UNION ALL SELECT 'dim_sector', 6, count(*) FROM dim_sector
UNION ALL SELECT 'dim_esco_occupation', 5, count(*) FROM dim_esco_occupation
