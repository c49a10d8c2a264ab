-- The load's checks on each delivery.
WITH pairs AS (
    SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
    FROM drop_skills
    WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
), records AS (
    SELECT snapshot_id, count(*) AS n, count(general_id) AS n_with_id,
        count(DISTINCT general_id) AS n_ids
    FROM drop_postings
    GROUP BY ALL
), orphans AS (
    SELECT snapshot_id FROM pairs ANTI JOIN drop_postings USING (snapshot_id, general_id)
), ids AS (
    SELECT snapshot_id FROM drop_postings UNION SELECT snapshot_id FROM drop_skills
)
SELECT snapshot_id, regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}') AS id_ok,
    coalesce(n, 0) AS n_records, coalesce(n - n_with_id, 0) AS n_null_ids,
    coalesce(n_ids, 0) AS n_postings, n_records - n_null_ids - n_postings AS n_repeats,
    n_skills, n_orphan_skills,
    id_ok AND n_records > 0 AND n_null_ids = 0 AND n_orphan_skills = 0 AS passes
FROM ids LEFT JOIN records USING (snapshot_id),
    LATERAL (SELECT count(*) AS n_skills FROM pairs p WHERE p.snapshot_id = ids.snapshot_id),
    LATERAL (
        SELECT count(*) AS n_orphan_skills FROM orphans o WHERE o.snapshot_id = ids.snapshot_id
    )
