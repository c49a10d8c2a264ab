-- The snapshots that an uninterrupted load into an empty warehouse publishes.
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
)
SELECT snapshot_id, 1::BIGINT AS n_catalogue_rows,
    (SELECT count(DISTINCT general_id) FROM drop_postings p WHERE p.snapshot_id = good.snapshot_id)
        AS n_postings,
    (SELECT count(*) FROM pairs WHERE pairs.snapshot_id = good.snapshot_id) AS n_skills
FROM good
