-- Skill rows, skills and postings at each level of the skill hierarchy.
SELECT level, code, count(*) AS n_skill_rows, count(DISTINCT idescoskill_level_3) AS n_skills,
    count(DISTINCT (snapshot_id, general_id)) AS n_postings
FROM fact_skills LEFT JOIN dim_esco_skill USING (idescoskill_level_3), LATERAL (VALUES
    (0, esco_v0101_hier_code_0), (1, esco_v0101_hier_code_1),
    (2, esco_v0101_hier_code_2), (3, esco_v0101_hier_code_3)
) AS levels(level, code)
GROUP BY level, code
