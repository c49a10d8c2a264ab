-- The skill dictionary with the demand for each skill.
SELECT d.*, count(general_id) AS n_postings, count(DISTINCT snapshot_id) AS n_snapshots
FROM dim_esco_skill d LEFT JOIN fact_skills USING (idescoskill_level_3)
GROUP BY ALL
