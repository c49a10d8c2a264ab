-- The twenty most requested skills of each occupation in each snapshot.
SELECT snapshot_id, idesco_level_4,
    (row_number() OVER (
        PARTITION BY snapshot_id, idesco_level_4 ORDER BY count(*) DESC, idescoskill_level_3
    ))::INT AS position,
    idescoskill_level_3, escoskill_level_3, count(*) AS n_postings
FROM fact_skills
JOIN fact_postings USING (snapshot_id, general_id)
JOIN dim_esco_skill USING (idescoskill_level_3)
LEFT JOIN dim_esco_occupation USING (idesco_level_5)
GROUP BY snapshot_id, idesco_level_4, idescoskill_level_3, escoskill_level_3
QUALIFY position <= 20
