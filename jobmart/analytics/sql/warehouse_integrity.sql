-- Whether each stored snapshot is catalogued, with no repeated facts, orphan skills or ambiguous codes.
WITH ids AS (
    SELECT snapshot_id FROM dim_snapshot
    UNION SELECT snapshot_id FROM fact_postings
    UNION SELECT snapshot_id FROM fact_skills
), codes AS (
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
), repeated_keys AS (
    SELECT dim_table, dim_key FROM stored GROUP BY dim_table, dim_key HAVING count(*) > 1
), found AS (
    SELECT ids.snapshot_id, ids.snapshot_id IN (SELECT snapshot_id FROM dim_snapshot) AS catalogued,
        n_postings, n_skills, n_null_ids, n_repeats, n_repeated_skills, n_orphan_skills,
        n_ambiguous_codes
    FROM ids, LATERAL (
        SELECT count(DISTINCT general_id) AS n_postings, count(*) - count(general_id) AS n_null_ids,
            count(general_id) - n_postings AS n_repeats
        FROM fact_postings p
        WHERE p.snapshot_id = ids.snapshot_id
    ), LATERAL (
        SELECT count(*) AS n_skills, count(*) - count(p.general_id) AS n_orphan_skills,
            count(*) - count(DISTINCT (general_id, idescoskill_level_3)) AS n_repeated_skills
        FROM fact_skills s LEFT JOIN fact_postings p USING (snapshot_id, general_id)
        WHERE s.snapshot_id = ids.snapshot_id
    ), LATERAL (
        SELECT count(*) AS n_ambiguous_codes
        FROM codes c JOIN repeated_keys USING (dim_table, dim_key)
        WHERE c.snapshot_id = ids.snapshot_id
    )
)
SELECT *, catalogued
    AND n_null_ids + n_repeats + n_repeated_skills + n_orphan_skills + n_ambiguous_codes = 0 AS intact
FROM found
