-- The fewest moves between occupations whose twenty core skills share at least five.
WITH RECURSIVE profiles AS (
    SELECT idesco_level_5 AS occupation, idescoskill_level_3 AS skill, count(*) AS n
    FROM fact_skills JOIN fact_postings USING (snapshot_id, general_id)
    WHERE idesco_level_5 <> ''
    GROUP BY ALL
), cores AS (
    FROM profiles QUALIFY row_number() OVER (PARTITION BY occupation ORDER BY n DESC, skill) <= 20
), neighbours AS MATERIALIZED (
    SELECT a.occupation AS here, b.occupation AS there
    FROM cores a JOIN cores b USING (skill)
    WHERE here <> there
    GROUP BY ALL
    HAVING count(*) >= 5
), searches(origin, n_moves, frontier, seen) AS (
    SELECT DISTINCT here, 0, [here], [here] FROM neighbours
    UNION ALL
    SELECT origin, n_moves + 1, list(DISTINCT there), any_value(seen) || list(DISTINCT there)
    FROM (SELECT origin, n_moves, unnest(frontier) AS here, seen FROM searches)
    JOIN neighbours USING (here)
    WHERE NOT list_contains(seen, there)
    GROUP BY origin, n_moves
)
SELECT origin AS from_occupation, unnest(frontier) AS to_occupation, n_moves
FROM searches
WHERE n_moves > 0
