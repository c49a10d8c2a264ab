-- Postings and requested skills per level-4 occupation.
SELECT idesco_level_4, count(DISTINCT (snapshot_id, general_id)) AS n_postings,
    count(idescoskill_level_3) AS n_skill_rows,
    count(DISTINCT idescoskill_level_3) AS n_distinct_skills,
    n_skill_rows / n_postings AS skills_per_posting
FROM fact_postings
LEFT JOIN dim_esco_occupation USING (idesco_level_5)
LEFT JOIN fact_skills USING (snapshot_id, general_id)
GROUP BY idesco_level_4
