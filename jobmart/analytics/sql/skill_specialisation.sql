-- Each skill's share within an occupation, against its share of the whole market.
SELECT idesco_level_4, idescoskill_level_3, count(*) AS n_postings,
    n_postings / sum(n_postings) OVER occupation AS share,
    share / (sum(n_postings) OVER skill / sum(n_postings) OVER ()) AS specialisation
FROM fact_skills
JOIN fact_postings USING (snapshot_id, general_id)
JOIN dim_esco_occupation USING (idesco_level_5)
WHERE idesco_level_4 IS NOT NULL
GROUP BY idesco_level_4, idescoskill_level_3
WINDOW occupation AS (PARTITION BY idesco_level_4), skill AS (PARTITION BY idescoskill_level_3)
