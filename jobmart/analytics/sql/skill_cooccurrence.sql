-- Pairs of skills that at least five postings ask for together.
WITH counted AS (
    SELECT snapshot_id, general_id, idescoskill_level_3 AS skill,
        count(*) OVER (PARTITION BY idescoskill_level_3) AS n
    FROM (SELECT DISTINCT * FROM fact_skills)
), pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b USING (snapshot_id, general_id)
    WHERE a.skill < b.skill
    GROUP BY ALL
    HAVING n_both >= 5
)
SELECT *,
    n_both * (SELECT count(DISTINCT (snapshot_id, general_id)) FROM fact_skills) / (n_a * n_b)
        AS lift,
    n_both / (n_a + n_b - n_both) AS jaccard
FROM pairs
