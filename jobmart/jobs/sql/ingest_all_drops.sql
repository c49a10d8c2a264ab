-- What becomes of each unpacked delivery, with the counts of those that are ingested.
WITH pairs AS (
    SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
    FROM drop_skills
    WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
    EXCEPT FROM fact_skills
), companies AS (
    SELECT snapshot_id, general_id, first(companyname ORDER BY row_id) AS companyname,
        count(*) AS n_records
    FROM drop_companies
    GROUP BY ALL
), orphaned AS (
    SELECT snapshot_id
    FROM (FROM pairs UNION ALL FROM fact_skills)
    ANTI JOIN drop_postings USING (snapshot_id, general_id)
    ANTI JOIN fact_postings USING (snapshot_id, general_id)
), clashing AS (
    SELECT snapshot_id FROM drop_postings SEMI JOIN fact_postings USING (snapshot_id, general_id)
), judged AS (
    SELECT snapshot_id,
        CASE
            WHEN NOT regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}') THEN 'bad_id'
            WHEN snapshot_id IN (SELECT snapshot_id FROM dim_snapshot) THEN 'skipped'
            WHEN bool_or(general_id IS NULL) THEN 'null_id'
            WHEN snapshot_id IN (FROM clashing) THEN 'stored_key'
            WHEN snapshot_id IN (FROM orphaned) THEN 'orphan_skills'
            ELSE 'ingested'
        END AS status,
        count(DISTINCT general_id) AS n_postings,
        count(DISTINCT general_id) FILTER (companyname <> '') AS n_named
    FROM drop_postings LEFT JOIN companies USING (snapshot_id, general_id)
    GROUP BY snapshot_id
)
SELECT snapshot_id, status, n_postings,
    (SELECT count(*) FROM pairs WHERE pairs.snapshot_id = judged.snapshot_id) AS n_skills, n_named
FROM judged WHERE status = 'ingested'
UNION ALL
SELECT snapshot_id, status, NULL, NULL, NULL FROM judged WHERE status <> 'ingested'
