-- The delivered codes that no dimension stores, once all records have arrived.
WITH codes AS (
    SELECT row_id, snapshot_id, dim_table, dim_key
    FROM drop_postings, LATERAL (VALUES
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
    WHERE dim_key <> '' OR (dim_key = '' AND dim_table NOT IN (
        'dim_geography', 'dim_cp2021', 'dim_esco_occupation', 'dim_source'
    ))
), stored AS (
    SELECT dim_table, dim_key FROM dim_lookups
    WHERE dim_table NOT IN ('dim_geography', 'dim_sector', 'dim_esco_occupation', 'dim_esco_skill')
    UNION ALL SELECT 'dim_geography', idcity FROM dim_geography
    UNION ALL SELECT 'dim_sector', idsector FROM dim_sector
    UNION ALL SELECT 'dim_esco_occupation', idesco_level_5 FROM dim_esco_occupation
)
SELECT dim_table, dim_key, min(row_id) AS first_row_id,
    arg_min(snapshot_id, row_id) AS first_snapshot, count(*) AS n_records
FROM codes ANTI JOIN stored USING (dim_table, dim_key)
GROUP BY ALL
