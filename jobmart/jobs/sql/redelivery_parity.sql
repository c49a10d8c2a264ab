-- The adverts that only one of a stored snapshot and its new delivery has.
WITH delivered AS (
    SELECT snapshot_id, general_id FROM drop_postings WHERE general_id IS NOT NULL
), stored AS (
    SELECT snapshot_id, general_id FROM fact_postings
), one_sided AS (
    SELECT *, 'delivered_only' AS side FROM (FROM delivered EXCEPT FROM stored)
    UNION ALL
    SELECT *, 'stored_only' FROM (FROM stored EXCEPT FROM delivered)
)
SELECT * FROM one_sided
WHERE snapshot_id IN (SELECT snapshot_id FROM drop_postings)
    AND snapshot_id IN (SELECT snapshot_id FROM dim_snapshot)
