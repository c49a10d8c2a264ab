-- The cosine similarity of every two occupations that share a skill.
WITH profiles AS (
    SELECT idesco_level_5 AS occupation, idescoskill_level_3 AS skill, count(*) AS n
    FROM fact_skills JOIN fact_postings USING (snapshot_id, general_id)
    WHERE idesco_level_5 <> ''
    GROUP BY ALL
), units AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY occupation)) AS weight FROM profiles
)
SELECT a.occupation AS occupation_a, b.occupation AS occupation_b, count(*) AS n_shared,
    sum(a.weight * b.weight) AS cosine
FROM units a JOIN units b USING (skill)
WHERE a.occupation < b.occupation
GROUP BY ALL
