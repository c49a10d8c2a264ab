-- Each delivered snapshot id, split up if it is valid.
WITH ids AS (
    SELECT snapshot_id FROM drop_postings
    UNION SELECT snapshot_id FROM drop_companies
    UNION SELECT snapshot_id FROM drop_skills
)
SELECT snapshot_id, regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}') AS valid,
    CASE WHEN valid THEN split_part(snapshot_id, '_', 1) END AS region_code,
    CASE WHEN valid THEN split_part(snapshot_id, '_', 2)::INT END AS year,
    CASE WHEN valid THEN split_part(snapshot_id, '_', 3)::INT END AS month
FROM ids
