-- Every posting once the good second deliveries have replaced their stored snapshots.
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
), postings AS (
    SELECT DISTINCT snapshot_id, general_id, true AS replaced
    FROM drop_postings SEMI JOIN renewed USING (snapshot_id)
    UNION ALL
    SELECT snapshot_id, general_id, false FROM fact_postings ANTI JOIN renewed USING (snapshot_id)
), skills AS (
    FROM pairs SEMI JOIN renewed USING (snapshot_id)
    UNION ALL
    FROM fact_skills ANTI JOIN renewed USING (snapshot_id)
)
SELECT snapshot_id, general_id, count(idescoskill_level_3) AS n_skills, replaced
FROM postings LEFT JOIN skills USING (snapshot_id, general_id)
GROUP BY ALL
