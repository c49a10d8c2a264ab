-- The fraction of postings with at least one skill of each flag.
WITH asked AS (
    SELECT *, (snapshot_id, general_id) AS posting
    FROM fact_postings
    LEFT JOIN dim_esco_occupation USING (idesco_level_5)
    LEFT JOIN fact_skills USING (snapshot_id, general_id)
    LEFT JOIN dim_esco_skill USING (idescoskill_level_3)
)
SELECT region_code, idesco_level_4, count(DISTINCT posting) AS n_postings,
    count(DISTINCT posting) FILTER (esco_v0101_green = 'Y') / n_postings AS green_share,
    count(DISTINCT posting) FILTER (pillar_digitalskills = 'Y') / n_postings AS digital_share,
    count(DISTINCT posting) FILTER (pillar_bigdata = 'Y') / n_postings AS bigdata_share,
    count(DISTINCT posting) FILTER (pillar_softskills = 'Y') / n_postings AS soft_share
FROM asked
GROUP BY region_code, idesco_level_4
