-- The distinct skill facts and whether each has a posting, once all records have arrived.
WITH pairs AS (
    SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
    FROM drop_skills
    WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
)
SELECT *, EXISTS (
    FROM drop_postings p WHERE p.snapshot_id = pairs.snapshot_id AND p.general_id = pairs.general_id
) AS has_posting
FROM pairs
