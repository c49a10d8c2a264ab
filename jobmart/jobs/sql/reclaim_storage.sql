-- The rows that each snapshot has after the overwrite. Storage must hold no others.
WITH pairs AS (
    SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
    FROM drop_skills
    WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
), good AS (
    SELECT snapshot_id
    FROM drop_postings
    WHERE regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}')
    EXCEPT SELECT snapshot_id FROM drop_postings WHERE general_id IS NULL
    EXCEPT SELECT snapshot_id FROM pairs ANTI JOIN drop_postings USING (snapshot_id, general_id)
), renewed AS (
    FROM good SEMI JOIN dim_snapshot USING (snapshot_id)
), visible AS (
    SELECT snapshot_id, 'posting' AS kind FROM fact_postings ANTI JOIN renewed USING (snapshot_id)
    UNION ALL SELECT snapshot_id, 'skill' FROM fact_skills ANTI JOIN renewed USING (snapshot_id)
    UNION ALL SELECT snapshot_id, 'skill' FROM pairs SEMI JOIN renewed USING (snapshot_id)
    UNION ALL SELECT snapshot_id, 'posting'
    FROM (SELECT DISTINCT snapshot_id, general_id FROM drop_postings)
    SEMI JOIN renewed USING (snapshot_id)
    UNION ALL SELECT snapshot_id, NULL FROM dim_snapshot
    UNION ALL SELECT snapshot_id, NULL FROM drop_postings
)
SELECT snapshot_id, snapshot_id IN (FROM renewed) AS replaced,
    count(*) FILTER (kind = 'posting') AS n_postings,
    count(*) FILTER (kind = 'skill') AS n_skills,
    count(kind) AS n_rows_on_storage
FROM visible
GROUP BY snapshot_id
