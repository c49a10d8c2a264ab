-- Which deliveries have all three archives, and which of those are not stored yet.
WITH archives AS (
    SELECT file_name, size_bytes,
        regexp_extract(file_name, '^[A-Z0-9]+_[0-9]+_[0-9]+') AS snapshot_id,
        regexp_extract(file_name, '[0-9]_([a-z_]+)\.zip$', 1) AS kind
    FROM drop_files
    WHERE folder = 'remote' AND regexp_full_match(
        file_name, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}_(postings|postings_raw|skills)\.zip'
    )
)
SELECT snapshot_id, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
    concat_ws(',',
        CASE WHEN NOT list_contains(list(kind), 'postings') THEN 'postings' END,
        CASE WHEN NOT list_contains(list(kind), 'postings_raw') THEN 'postings_raw' END,
        CASE WHEN NOT list_contains(list(kind), 'skills') THEN 'skills' END
    ) AS missing_kinds,
    count(*) = 3 AS complete,
    count(*) = 3 AND snapshot_id NOT IN (SELECT snapshot_id FROM dim_snapshot) AS pending
FROM archives
GROUP BY snapshot_id
