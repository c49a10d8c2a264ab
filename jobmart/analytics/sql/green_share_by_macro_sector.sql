-- The fraction of requested skills that are green, per snapshot and macro-sector.
SELECT snapshot_id, idmacro_sector, macro_sector,
    count(*) FILTER (esco_v0101_green = 'Y') / count(*) AS green_share, count(*) AS n_skill_rows
FROM fact_skills
JOIN fact_postings USING (snapshot_id, general_id)
LEFT JOIN dim_sector USING (idsector)
LEFT JOIN dim_esco_skill USING (idescoskill_level_3)
GROUP BY ALL
