-- Each snapshot's rows before and after those older than twelve months are withdrawn.
WITH counted AS (
    SELECT snapshot_id,
        count(*) FILTER (kind = 'posting') AS n_postings_before,
        count(*) FILTER (kind = 'skill') AS n_skills_before,
        bool_or(kind = 'listed') AS listed
    FROM (
        SELECT snapshot_id, 'posting' AS kind FROM fact_postings
        UNION ALL SELECT snapshot_id, 'skill' FROM fact_skills
        UNION ALL SELECT snapshot_id, 'listed' FROM dim_snapshot
    )
    GROUP BY ALL
), expired AS (
    SELECT snapshot_id FROM dim_snapshot
    QUALIFY year * 12 + month <= max(year * 12 + month) OVER () - 12
)
SELECT snapshot_id, removed, n_postings_before, n_skills_before,
    if(removed, 0, n_postings_before) AS n_postings,
    if(removed, 0, n_skills_before) AS n_skills,
    listed AND NOT removed AS catalogued
FROM (SELECT *, snapshot_id IN (FROM expired) AS removed FROM counted)
